"""Generate surrogates for detected values from a secret key, preserving entity kind, script, gender and format.

Each attempt produces another candidate. Later attempts draw from a larger value space, so collision resolution
terminates even when a corpus has exhausted a short format.
"""

import hmac
import ipaddress
import string
from random import Random

from lowtide.llm.entities import KEY_PREFIX, iban_remainder, luhn_sum
from lowtide.llm.names import get_substitute_letters, get_script

# The surrogate may grow by one character or syllable each time this many attempts have failed.
ATTEMPTS_PER_FORMAT = 4

_GROUPED_FORMAT_KINDS = frozenset(["card", "iban", "national_id", "phone"])
_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return a candidate surrogate in canonical form. Without the key, it reveals only the format of the value."""
    rng = Random(hmac.digest(key, f"{kind} {attempt} {value}".encode(), "sha256"))
    extra_length = attempt // ATTEMPTS_PER_FORMAT
    padding = "0" * extra_length
    match kind:
        case "email":
            name, _, tld = value.rpartition(".")
            return _randomize_chars(name.replace("@", f"{padding}@"), rng) + f".{tld}"
        case "secret":
            prefix = (
                prefix_match[0] if (prefix_match := KEY_PREFIX.match(value)) else ""
            )
            is_hex = set(value) <= set(string.hexdigits)
            return prefix + _randomize_chars(
                value.removeprefix(prefix) + padding, rng, "abcdef" if is_hex else None
            )
        case "card":
            number = value[0] + _randomize_chars(value[1:-1] + padding, rng)
            return number + str(-luhn_sum(f"{number}0") % 10)
        case "iban":
            account = _randomize_chars(value[4:] + padding, rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4":
            octet_ranges = (
                range(1, 255) if extra_length else _OCTETS_BY_DIGITS[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(
                str(rng.choice(choices)) for choices in octet_ranges
            ) + _randomize_chars(padding[8:], rng)
        case "ipv6":
            groups = (
                group and f"{rng.randrange(1, 16 ** len(group)):x}"
                for group in value.split(":")
            )
            return ipaddress.IPv6Address(
                rng.getrandbits(128) if extra_length else ":".join(groups)
            ).compressed
        case "national_id" | "phone":
            return _randomize_chars(value + padding, rng)
    return "-".join(_name(kind, part, attempt, rng) for part in value.split("-"))


def apply_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format the surrogate like the original mention, preserving its separators, country code and capitalization."""
    if kind in _GROUPED_FORMAT_KINDS:
        characters = list(original)
        positions = [
            index for index, character in enumerate(original) if character.isalnum()
        ][-len(surrogate) :]
        for index, character in zip(positions, surrogate):
            characters[index] = character
        return "".join(characters) + surrogate[len(positions) :]
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind.endswith("_name"):
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, original.ljust(len(surrogate)))
    )


def _randomize_chars(text: str, rng: Random, letters: str | None = None) -> str:
    """Randomize digits and letters, preserving case. Letters come from ``letters`` if given, else the same script."""

    def replace(character: str) -> str:
        if character.isnumeric():
            return rng.choice(string.digits)
        if not character.isalpha():
            return character
        replacement = rng.choice(letters or get_substitute_letters(character))
        return replacement.upper() if character.isupper() else replacement

    return "".join(map(replace, text))


def _name(kind: str, name: str, attempt: int, rng: Random) -> str:
    """Generate a surrogate name from random syllables and an ending of the same gender.

    For given names, the first attempt picks a common name instead. For scripts with no name data, each letter is
    replaced with a random one from the same script.
    """
    script = get_script(name[0])
    gender = kind.removesuffix("_name")
    if script is None:
        return _randomize_chars(name + name[0] * (attempt // ATTEMPTS_PER_FORMAT), rng)
    if gender == "family":
        endings = script.family_endings[
            (
                "female"
                if name.endswith(tuple(script.family_endings["female"]))
                else "male"
            )
        ]
    else:
        gender = rng.choice(["female", "male"]) if gender == "given" else gender
        if attempt == 0:
            return rng.choice(script.given_names[gender])
        endings = script.given_endings[gender]
    part_choices = [script.consonants, script.vowels] * (
        2 + attempt // ATTEMPTS_PER_FORMAT
    ) + [script.consonants, endings]
    return "".join(map(rng.choice, part_choices))
