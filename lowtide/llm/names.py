"""Reference data for personal names: common given names, honorifics, and per-script name patterns."""

import unicodedata
from collections import defaultdict
from functools import cache
from typing import NamedTuple

# Unicode name prefixes with fewer letters than this are symbols (e.g. the micro sign), not alphabets to sample from.
_MIN_ALPHABET_SIZE = 16


class Script(NamedTuple):
    vowels: str
    consonants: str
    # Keyed by gender: common given names, given name suffixes, and family name suffixes.
    given_names: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    family_endings: dict[str, list[str]]


def _split_names_by_gender(female: str, male: str) -> dict[str, list[str]]:
    return {"female": female.split(), "male": male.split()}


SCRIPTS = {
    "LATIN": Script(
        "aeiou",
        "bdfgklmnprstvz",
        _split_names_by_gender(
            """aisha alice amanda amina ana angela anna ashley ayşe barbara camille carmen catherine charlotte claire
            deborah elena elizabeth emily emma fatima francesca giulia hannah helen ingrid isabel jane jennifer jessica
            julia karen katarzyna kimberly lakshmi laura linda lisa lucía margaret maria maría marie mary melissa
            michelle monika nancy nathalie ngozi nicole olga olivia patricia priya rachel rebecca sabine sandra sarah
            sophie stephanie sunita susan ursula yoko zainab""",
            """abdullah ahmed amit andreas andrew anthony antonio benjamin brian carlos charles christopher daniel david
            edward emeka eric francisco françois george giovanni giuseppe hans hiroshi ibrahim ivan jacques james jason
            javier joão john josé joseph joshua juan jürgen kenneth kevin klaus luis manuel matthew mehmet michael
            miguel mohamed muhammad omar paul pedro peter pierre piotr rahul rajesh richard robert ryan stefan steven
            thomas timothy william wolfgang""",
        ),
        _split_names_by_gender("a ina ella", "o us an"),
        _split_names_by_gender("son er ez ard", "son er ez ard"),
    ),
    "CYRILLIC": Script(
        "аеиоу",
        "бвгдзклмнпрст",
        _split_names_by_gender(
            "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
            "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        ),
        _split_names_by_gender("ина ия", "ей ан"),
        _split_names_by_gender("ова ева ина ская", "ов ев ин ский"),
    ),
    "GREEK": Script(
        "αειοη",
        "βγδκλμνπρτ",
        _split_names_by_gender(
            "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία",
            "γεώργιος γιάννης δημήτρης κώστας νίκος παναγιώτης",
        ),
        _split_names_by_gender("ια ινη", "ος ης"),
        _split_names_by_gender("ου η ά α", "ος ης ας"),
    ),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}

# Honorifics mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа".split(), "female"
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин".split(), "male"),
    **dict.fromkeys(["Dr", "Prof"]),
}

# Context cues that directly precede (INTRODUCTIONS) or follow (REPORTING_VERBS) a person's full name.
INTRODUCTIONS = (
    *(
        "Dear",
        "Hello",
        "name is",
        "Name:",
        "Author:",
        "From:",
        "Signed-off-by:",
        "Sincerely,",
        "Regards,",
    ),
    *(
        "written by",
        "Written by",
        "posted by",
        "Posted by",
        "said",
        "says",
        "heiße",
        "m'appelle",
        "me llamo",
    ),
)
REPORTING_VERBS = (
    "said",
    "says",
    "wrote",
    "writes",
    "told",
    "asked",
    "replied",
    "was born",
    "died",
)


def get_script(letter: str) -> Script | None:
    """Return the letter's script, or None if there is no name data for it."""
    return SCRIPTS.get(_get_script_name(letter))


def get_substitute_letters(letter: str) -> str:
    """Return the lowercase same-script letters that can replace ``letter``. In ``SCRIPTS``, vowels replace vowels."""
    normalized = unicodedata.normalize("NFKC", letter).lower()[0]
    script = get_script(normalized)
    if script is None and (
        alphabet := _build_alphabets().get(_get_script_name(normalized))
    ):
        return alphabet
    script = script or SCRIPTS["LATIN"]
    return (
        script.vowels
        if unicodedata.normalize("NFD", normalized)[0] in script.vowels
        else script.consonants
    )


def _get_script_name(letter: str) -> str:
    """Return the script prefix of the letter's Unicode name. Hangul syllables are kept separate from their jamo."""
    words = unicodedata.name(letter, "").split()
    return " ".join(words[: 2 if words[:1] == ["HANGUL"] else 1])


@cache
def _build_alphabets() -> dict[str, str]:
    """Map each script to its lowercase and caseless letters in the BMP, excluding ligatures and variant forms."""
    letters_by_script = defaultdict(list)
    for letter in map(chr, range(0x10000)):
        if unicodedata.category(letter) in ("Ll", "Lo") and unicodedata.is_normalized(
            "NFKC", letter
        ):
            letters_by_script[_get_script_name(letter)].append(letter)
    return {
        name: "".join(letters)
        for name, letters in letters_by_script.items()
        if len(letters) >= _MIN_ALPHABET_SIZE
    }
