"""Porter (1980) suffix stripping, with the widely used extensions.

Extensions over the published algorithm: words of one or two characters are
left alone; a small set of irregular forms maps directly to a stem; ``ies``
and ``ied`` on four-letter words keep an ``ie`` (``dies`` -> ``die``);
``y`` turns into ``i`` only after a consonant that is not the first letter;
``alli`` is reduced before the other step-2 rules and step 2 re-runs;
``fulli`` -> ``ful`` and ``logi`` -> ``log`` are extra step-2 rules; and a
two-letter vowel-consonant stem counts as ending consonant-vowel-consonant.

This is a per-term helper: Spark jobs call it once per distinct term.
"""

from __future__ import annotations

from functools import lru_cache

_VOWELS = frozenset("aeiou")

# Irregular forms and the stem each one maps to.
_IRREGULAR = {
    "skies": "sky", "sky": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news", "innings": "inning", "inning": "inning", "outings": "outing",
    "outing": "outing", "cannings": "canning", "canning": "canning", "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}


def _consonants(word: str) -> list[bool]:
    """Per position: is the letter a consonant?  'y' is one after a vowel or at the start."""
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(True if i == 0 else not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-to-consonant transitions."""
    f = _consonants(stem)
    return sum(1 for i in range(len(f) - 1) if not f[i] and f[i + 1])


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    f = _consonants(word)
    if len(word) >= 3:
        return f[-3] and not f[-2] and f[-1] and word[-1] not in "wxy"
    return len(word) == 2 and not f[0] and f[1]


def _m_pos(stem: str) -> bool:
    return _measure(stem) > 0


def _m_gt1(stem: str) -> bool:
    return _measure(stem) > 1


def _first_rule(word: str, rules) -> str:
    """Apply the rule of the first matching suffix; when its condition fails, stop."""
    for suffix, replacement, condition in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if condition is None or condition(stem):
                return stem + replacement
            return word
    return word


_STEP1A = [("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)]

_STEP2 = [
    ("ational", "ate", _m_pos), ("tional", "tion", _m_pos), ("enci", "ence", _m_pos),
    ("anci", "ance", _m_pos), ("izer", "ize", _m_pos), ("bli", "ble", _m_pos),
    ("alli", "al", _m_pos), ("entli", "ent", _m_pos), ("eli", "e", _m_pos),
    ("ousli", "ous", _m_pos), ("ization", "ize", _m_pos), ("ation", "ate", _m_pos),
    ("ator", "ate", _m_pos), ("alism", "al", _m_pos), ("iveness", "ive", _m_pos),
    ("fulness", "ful", _m_pos), ("ousness", "ous", _m_pos), ("aliti", "al", _m_pos),
    ("iviti", "ive", _m_pos), ("biliti", "ble", _m_pos), ("fulli", "ful", _m_pos),
    # 'logi' -> 'log' with the 'l' counted in the stem.
    ("logi", "log", lambda stem: _m_pos(stem + "l")),
]

_STEP3 = [
    ("icate", "ic", _m_pos), ("ative", "", _m_pos), ("alize", "al", _m_pos),
    ("iciti", "ic", _m_pos), ("ical", "ic", _m_pos), ("ful", "", _m_pos), ("ness", "", _m_pos),
]

_STEP4 = [
    ("al", "", _m_gt1), ("ance", "", _m_gt1), ("ence", "", _m_gt1), ("er", "", _m_gt1),
    ("ic", "", _m_gt1), ("able", "", _m_gt1), ("ible", "", _m_gt1), ("ant", "", _m_gt1),
    ("ement", "", _m_gt1), ("ment", "", _m_gt1), ("ent", "", _m_gt1),
    ("ion", "", lambda stem: _m_gt1(stem) and stem[-1:] in ("s", "t")),
    ("ou", "", _m_gt1), ("ism", "", _m_gt1), ("ate", "", _m_gt1), ("iti", "", _m_gt1),
    ("ous", "", _m_gt1), ("ive", "", _m_gt1), ("ize", "", _m_gt1),
]


def _step1a(w: str) -> str:
    if len(w) == 4 and w.endswith("ies"):
        return w[:-3] + "ie"
    return _first_rule(w, _STEP1A)


def _step1b(w: str) -> str:
    if w.endswith("ied"):
        return w[:-3] + ("ie" if len(w) == 4 else "i")
    if w.endswith("eed"):
        stem = w[:-3]
        return stem + "ee" if _m_pos(stem) else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix) and _has_vowel(w[: -len(suffix)]):
            stem = w[: -len(suffix)]
            break
    else:
        return w
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if _double_consonant(stem):
        return stem if stem[-1] in "lsz" else stem[:-1]
    if _measure(stem) == 1 and _cvc(stem):
        return stem + "e"
    return stem


def _step1c(w: str) -> str:
    if w.endswith("y") and len(w) > 2 and _consonants(w)[-2]:
        return w[:-1] + "i"
    return w


def _step2(w: str) -> str:
    if w.endswith("alli") and _m_pos(w[:-4]):
        return _step2(w[:-4] + "al")
    return _first_rule(w, _STEP2)


def _step5a(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            return stem
    return w


def _step5b(w: str) -> str:
    if w.endswith("ll") and _m_gt1(w[:-1]):
        return w[:-1]
    return w


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """The Porter stem of a lower-case word."""
    if word in _IRREGULAR:
        return _IRREGULAR[word]
    if len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _step2(w)
    w = _first_rule(w, _STEP3)
    w = _first_rule(w, _STEP4)
    w = _step5a(w)
    return _step5b(w)
