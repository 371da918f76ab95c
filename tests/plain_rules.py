"""Brute-force, single-machine statements of the text rules, for comparison.

Written with Python's ``re`` and ``unicodedata`` directly from the rule
descriptions, one document at a time; the Spark operators must agree with
these on every document.
"""

import re
import unicodedata

NAME = r"[A-Za-z][A-Za-z0-9_-]+"
RETWEET = re.compile(r"(?<=RT\s)(@\s?" + NAME + ")")
MENTION = re.compile(r"(?<!RT\s)(@\s?" + NAME + r")[^.]")
HASHTAG = re.compile(r"(#\s?" + NAME + ")")
WEB = re.compile(r"(https?://\S+|www\.\S+)")
SHORT = re.compile(r"(bit.ly/\S+)")
PIC = re.compile(r"pic.twitter.com/[a-zA-Z0-9]+")

LDA_SET = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~“”‘’•"
KMEANS_SET = "".join(c for c in LDA_SET if c not in "!?:;")


def strip_links(t):
    if t is None:
        return None
    return PIC.sub("", SHORT.sub("", WEB.sub("", t)))


def strip_mentions(t):
    if t is None:
        return None
    return MENTION.sub("", RETWEET.sub("", t))


def entities(t):
    if t is None:
        return {}
    rt = RETWEET.findall(t)
    un = strip_links(t)
    return {
        "retweet": rt[:1],
        "mention": MENTION.findall(un),
        "hashtag": HASHTAG.findall(un),
        "link": WEB.findall(t) + SHORT.findall(t),
        "picture": PIC.findall(t),
    }


def expand_words(t, forms):
    """Words are maximal runs of letters and apostrophes."""
    if t is None:
        return None
    out, i, n = [], 0, len(t)
    while i < n:
        c = t[i]
        if c.isalpha() or c in "'’":
            j = i
            while j < n and (t[j].isalpha() or t[j] in "'’"):
                j += 1
            w = t[i:j]
            out.append(forms.get(w.replace("’", "'").lower(), w))
            i = j
        else:
            out.append(c)
            i += 1
    return "".join(out)


def drop_stop(t, stops):
    if t is None:
        return None
    return " ".join(p for p in t.split(" ") if p not in stops)


def fold(t):
    if t is None:
        return None
    return unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii")


def strip_digits(t):
    if t is None:
        return None
    return re.sub(r"\w*\d\w*", "", re.sub(r"[0-9]+", "", t))


def strip_punct(t, chars):
    if t is None:
        return None
    return re.sub("[" + re.escape(chars) + "]+", " ", t)


def collapse(t):
    if t is None:
        return None
    return re.sub(r"\s+", " ", t)
