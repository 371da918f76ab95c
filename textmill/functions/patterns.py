"""Regular expressions for entities and cleaning, in Java regex syntax.

White space follows the Unicode white-space set of Python's ``\\s`` (which
also counts U+001C..U+001F), spelled out as a class so that the same text
gives the same matches whatever the regex engine's defaults are.  A "."
that must not cross a line is written ``[^\\n]``.
"""

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, U+001C..U+001F, space, U+0085, no-break space, U+1680,
# U+2000..U+200A, line and paragraph separators, U+202F, U+205F, U+3000.
WS_CHARS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WS = f"[{WS_CHARS}]"
NOT_WS = f"[^{WS_CHARS}]"

# A handle or tag name: one ASCII letter, then one or more letters, digits, '-' or '_'.
NAME = r"[A-Za-z][A-Za-z0-9_-]+"

# The retweeted handle: '@', an optional white-space character and a NAME,
# right after 'RT' and one white-space character.  What stands before the '@' is
# looked at after it, which spares the look at all other characters.
RETWEET = f"(@(?<=RT{WS}@){WS}?{NAME})"
# A mentioned handle not preceded by 'RT ', followed by one character other than '.'.
MENTION = f"(@(?<!RT{WS}@){WS}?{NAME})[^.]"
# A hashtag: '#', an optional white-space character and a NAME.
HASHTAG = f"(#{WS}?{NAME})"
# Web links: http://, https:// or www. and everything up to the next white space.
WEB_LINK = f"(https?://{NOT_WS}+|www\\.{NOT_WS}+)"
# Short links: 'bit', any character but a line feed, 'ly/' and non-white-space.
SHORT_LINK = f"(bit[^\\n]ly/{NOT_WS}+)"
# Picture links: 'pic', any char, 'twitter', any char, 'com/' and ASCII letters or digits.
PICTURE = r"(pic[^\n]twitter[^\n]com/[a-zA-Z0-9]+)"

# Punctuation removed by the LDA profile: ! " $ % & ' ( ) * + , - . / : ; < = > ? @ [ ] ^ _ ` { | } ~
# and the curly quotes U+201C U+201D U+2018 U+2019 and the bullet U+2022.
LDA_PUNCTUATION = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~“”‘’•"
# The k-means profile keeps ! ? : ; (sentence marks) and removes the rest of the LDA set.
KMEANS_PUNCTUATION = "".join(c for c in LDA_PUNCTUATION if c not in "!?:;")


def char_class(chars: str) -> str:
    """A Java character class matching exactly ``chars``."""
    out = []
    for c in chars:
        if c.isalnum():
            out.append(c)
        elif ord(c) < 128:
            out.append("\\" + c)
        else:
            out.append(f"\\x{{{ord(c):x}}}")
    return "[" + "".join(out) + "]"


def quote(text: str) -> str:
    """Escape every non-alphanumeric ASCII character for a Java regex."""
    return "".join("\\" + c if (ord(c) < 128 and not c.isalnum()) else c for c in text)


def quote_replacement(text: str) -> str:
    """Escape ``$`` and ``\\`` for a Java regex replacement string."""
    return text.replace("\\", "\\\\").replace("$", "\\$")
