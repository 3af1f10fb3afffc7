"""Detection of PII and secrets in a single text, and generation of surrogate values to replace them."""

import string
import struct
import unicodedata
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from random import Random
from typing import NamedTuple

import regex


class Mention(NamedTuple):
    """A detected text span. All mentions of an entity share the same ``kind`` and normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


class _NameLexicon(NamedTuple):
    female_name: str
    male_name: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    family_endings: str


# Common given names for each script, plus the letters and suffixes used to generate synthetic names.
_NAMES_BY_SCRIPT = {
    "LATIN": _NameLexicon(
        "Alice Anna Camille Carmen Claire Elizabeth Emma Hannah Isabel Jane Jennifer Julia Katrin Laura Linda Lucía "
        "Maria María Marie Mary Olivia Patricia Sabine Sarah Sophie Susan",
        "Andreas Antonio Carlos Daniel David François Hans Jacques James Javier John José Juan Klaus Luis Michael "
        "Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang",
        "bdfgklmnprstv",
        "aeiou",
        "na",
        "rio",
        "son berg mann ton nez",
    ),
    "CYRILLIC": _NameLexicon(
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
        "бвгдклмнпрст",
        "аеиоу",
        "на",
        "слав",
        "ров рова нов нова",
    ),
    "GREEK": _NameLexicon(
        "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
        "βγδκλμνπρτ",
        "αειο",
        "να",
        "νος",
        "λος λου κης κη",
    ),
}
# English, German, French and Spanish honorifics, keyed by the kind assigned to the given name that follows.
_TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta",
    "male_name": "Mr Herr Monsieur Señor Sr",
    "family_name": "Dr Prof",
}
# Phrases that introduce a person, keyed by the kind assigned to the name that follows.
_INTRO_PHRASES = {
    "female_name": ["her name is", "её зовут"],
    "male_name": ["his name is", "его зовут"],
    "family_name": [
        "my name is",
        "ich heiße",
        "mein Name ist",
        "je m'appelle",
        "me llamo",
        "меня зовут",
    ],
}
# Particles that may precede a family name.
_SURNAME_PARTICLES = "da|de|del|der|di|du|la|van|von"
# API key prefixes of some widely used services.
_API_KEY_PREFIXES = (
    "AIza|AKIA|ASIA|gho_|ghp_|github_pat_|glpat-|sk-|sk_live_|sk_test_|xoxb-|xoxp-"
)

_KIND_BY_GIVEN_NAME = {
    name: kind
    for lexicon in _NAMES_BY_SCRIPT.values()
    for kind in _NameLexicon._fields[:2]
    for name in getattr(lexicon, kind).split()
}
_KIND_BY_TITLE = {
    title: kind for kind, titles in _TITLES.items() for title in titles.split()
}
_KIND_BY_INTRO_PHRASE = {
    first_char + phrase[1:]: kind
    for kind, phrases in _INTRO_PHRASES.items()
    for phrase in phrases
    for first_char in (phrase[0], phrase[0].upper())
}
_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD = r"\p{Lu}(?:'\p{Lu})?\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}\p{Ll}++)?"
_URL_USER = r"://[^\s/:@]{0,64}:"
_BASE64 = "[A-Za-z0-9+/=]"
_IDENTIFIER_PATTERN = regex.compile(
    rf"""
      (?<![\w.%+-]) (?P<email> [\w.%+-]++ @ (?<! {_URL_USER} [^\s/@]+ @ ) [\w-]++ (?:\.[\w-]++)+ )
    | (?i: password|passwd|secret|token|(?:api|access)[_-]?key ) ["']? \ ? (?: = | :(?=\ ?\S{{0,64}}[0-9]) ) \ ? ["']?
      (?P<secret> [^\s"']{{5,}} \w )
    | \b (?:{_API_KEY_PREFIXES}) (?P<secret> [A-Za-z0-9][A-Za-z0-9_-]{{15,}} )
    | (?<!\w) (?:
          \+ [0-9]{{1,3}} [ .-] (?P<phone> (?:\([0-9]{{1,4}}\))? [ .-]? [0-9] (?:[ .-]?[0-9]){{6,10}} )
        | \+ [0-9] (?P<phone> [0-9]{{8,13}} )
        | (?<![0-9][.-]) (?:
              (?P<card> [0-9]{{4}} (?:[ -]?[0-9]{{4}}){{3}} | 3[47][0-9]{{2}} [ -]? [0-9]{{6}} [ -]? [0-9]{{5}} )
            | (?P<national_id> [0-9]{{3}} - [0-9]{{2}} - [0-9]{{4}} )
            | (?P<phone> (?: \([0-9]{{3}}\)\ ? | [0-9]{{3}}[.-] ) [0-9]{{3}} [.-] [0-9]{{4}} )
            | (?P<ip_address> {_OCTET} (?:\.{_OCTET}){{3}} )
        )
      ) (?! \w | \.[0-9] )
    """,
    regex.VERBOSE,
)
# Credentials recognized by their surrounding syntax, keyed by a required substring that serves as a prefilter.
_CREDENTIAL_PATTERNS = {
    "@": regex.compile(rf"{_URL_USER}([^\w\s/@]*+\w[^\s/@]*+)@"),
    "Bearer ": regex.compile(r"\bBearer (?=\S{0,64}[0-9])([\w.~+/-]{15,}\w)"),
    "eyJ": regex.compile(r"(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+)"),
    "PRIVATE KEY": regex.compile(
        rf"BEGIN [A-Z ]{{0,16}}PRIVATE KEY-----\s*+((?:\s*+{_BASE64}{{16,}}+)+(?:\s*+{_BASE64}++(?=\s*-----END))?)"
    ),
}
_IBAN_PATTERN = regex.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_IPV6_PATTERN = regex.compile(
    r"(?<![\w:])(?=[a-f:]{0,38}[0-9])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![:.]?\w)",
    regex.I,
)
_NAME = rf"(?!(?:{'|'.join(_KIND_BY_TITLE)})\b){_CAPITALISED_WORD}"
_LEADING_PARTICLES = rf"(?:(?:{_SURNAME_PARTICLES})[ ]){{0,2}}"
_FAMILY_NAME = rf"(?:\p{{Lu}}\.\ ){{0,3}}{_LEADING_PARTICLES}(?P<family>{_NAME})"
_FULL_NAME_PATTERN = regex.compile(
    rf"""\b (?: (?P<title>{"|".join(_KIND_BY_TITLE)}) \.? \  (?:(?P<given>{_NAME})\ )? {_FAMILY_NAME}
              | (?P<given>{"|".join(_KIND_BY_GIVEN_NAME)}) \  {_FAMILY_NAME}
              | (?P<title>{"|".join(map(regex.escape, _KIND_BY_INTRO_PHRASE))}) \  (?P<given>{_NAME}) (?:\ {_FAMILY_NAME})? )""",
    regex.VERBOSE,
)
_NAME_WORD_PATTERN = regex.compile(rf"\b(?:{_CAPITALISED_WORD}|\p{{Lu}}{{2,}})\b")
_NAME_PREFILTER = rf"(?:{'|'.join([*_KIND_BY_TITLE, *_KIND_BY_INTRO_PHRASE, *_KIND_BY_GIVEN_NAME])})\.? {_LEADING_PARTICLES}\p{{Lu}}"

# Cheap prefilter that matches every text containing a mention.
PII_PREFILTER_PATTERN = "|".join(
    ["[0-9@=]", _API_KEY_PREFIXES, *_CREDENTIAL_PATTERNS, _NAME_PREFILTER]
)


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions in a text, ordered by position. Overlaps are resolved in favour of the earliest start."""
    detectors = (
        _find_identifiers,
        _find_credentials,
        _find_ibans,
        _find_ipv6_addresses,
        _find_names,
    )
    mentions = []
    candidates = [candidate for detector in detectors for candidate in detector(text)]
    for mention in sorted(
        candidates, key=lambda candidate: (candidate.start, -candidate.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def generate_surrogate(kind: str, value: str, rng: Random, extra_length: int) -> str:
    """Generate a random value of the same kind, gender, script and format, extended by ``extra_length`` units."""
    if kind in _TITLES:
        return _generate_name(kind, value, rng, extra_length)
    if kind == "ip_address":
        range_by_length = {1: (1, 10), 2: (10, 100), 3: (100, 255)}
        octets = (
            rng.randrange(*((1, 255) if extra_length else range_by_length[len(octet)]))
            for octet in value.split(".")
        )
        return ".".join(map(str, octets))
    if kind == "ipv6_address":
        prefix, *groups = struct.unpack(">8H", IPv6Address(value).packed)
        random_groups = (
            rng.randrange(1, 1 << 16) if group or extra_length else 0
            for group in groups
        )
        return str(IPv6Address(struct.pack(">8H", prefix, *random_groups)))
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(value[4:], rng)
        return f"{country}{98 - _iban_remainder(f'{country}00{account}'):02}{account}"
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_characters('x' * extra_length + address, rng)}.{tld}"
    if kind == "card":
        digits = value[0] + _randomize_characters(value[1:-1], rng)
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return f"{digits}{-luhn_sum % 10}"
    if kind in _NUMERIC_KINDS:
        return rng.choice("2345678") + _randomize_characters(
            value[1:] + "0" * extra_length, rng
        )
    return _randomize_characters(
        value + "0" * extra_length,
        rng,
        letters=6 if set(value) <= set(string.hexdigits) else 26,
    )


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and capitalization of the original mention to its surrogate."""
    if kind == "secret":
        return surrogate
    if kind in _NUMERIC_KINDS:
        digits = iter(surrogate)
        return "".join(
            next(digits) if char.isalnum() else char for char in original
        ) + "".join(digits)
    if original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if original[0].isupper() else surrogate


def _find_identifiers(text: str) -> Iterator[Mention]:
    for match in _IDENTIFIER_PATTERN.finditer(text):
        kind, value = next(
            (kind, value) for kind, value in match.groupdict().items() if value
        )
        if kind != "secret":
            value = (
                "".join(filter(str.isdigit, value))
                if kind in _NUMERIC_KINDS
                else value.lower()
            )
        yield Mention(*match.span(kind), kind, value)


def _find_credentials(text: str) -> Iterator[Mention]:
    """Find passwords in URLs, bearer tokens, JWTs and private key bodies."""
    for marker, pattern in _CREDENTIAL_PATTERNS.items():
        for match in pattern.finditer(text) if marker in text else ():
            yield Mention(*match.span(1), "secret", match[1])


def _find_ibans(text: str) -> Iterator[Mention]:
    """Find IBANs with a valid checksum. Each match is also tried without its last group, which may be an unrelated word."""
    for match in _IBAN_PATTERN.finditer(text):
        for candidate in (match[0], match[0].rpartition(" ")[0]):
            value = candidate.replace(" ", "")
            if len(value) >= 15 and _iban_remainder(value) == 1:
                yield Mention(
                    match.start(), match.start() + len(candidate), "iban", value
                )


def _iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_ipv6_addresses(text: str) -> Iterator[Mention]:
    for match in _IPV6_PATTERN.finditer(text) if ":" in text else ():
        try:
            address = IPv6Address(match[0])
        except AddressValueError:
            continue
        yield Mention(*match.span(), "ipv6_address", str(address))


def _find_names(text: str) -> Iterator[Mention]:
    """Find the parts of each full, titled or introduced name, including standalone occurrences elsewhere in the text."""
    kind_by_name = {}
    # Allow overlapping matches so that a middle name can start another match that captures the family name.
    for match in _FULL_NAME_PATTERN.finditer(text, overlapped=True):
        title, given, family = match.group("title", "given", "family")
        if family and family != given:
            kind_by_name[family.lower()] = _KIND_BY_GIVEN_NAME.get(
                family, "family_name"
            )
        if given and given != family:
            kind_by_name[given.lower()] = (
                _KIND_BY_GIVEN_NAME.get(given)
                or _KIND_BY_TITLE.get(title)
                or _KIND_BY_INTRO_PHRASE[title]
            )
    for word in _NAME_WORD_PATTERN.finditer(text) if kind_by_name else ():
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def _generate_name(kind: str, value: str, rng: Random, extra_length: int) -> str:
    lexicon = _NAMES_BY_SCRIPT.get(_get_unicode_script(value[0]))
    if not lexicon:
        return _randomize_characters(value + value[-1] * extra_length, rng)
    stem = "".join(
        rng.choice(lexicon.consonants) + rng.choice(lexicon.vowels)
        for _ in range(2 + extra_length)
    )
    if kind == "family_name":
        # In some scripts the last letter of a family name indicates gender.
        endings = lexicon.family_endings.split()
        return stem + rng.choice(
            [ending for ending in endings if ending[-1] == value[-1]] or endings[:1]
        )
    if not extra_length and rng.random() < 0.5:
        return rng.choice(getattr(lexicon, kind).split()).lower()
    return stem + (
        lexicon.female_ending if kind == "female_name" else lexicon.male_ending
    )


def _randomize_characters(value: str, rng: Random, letters: int = 26) -> str:
    """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""

    def get_replacements(char: str) -> str | list[str]:
        if not char.isalnum():
            return char
        for alphabet in (string.ascii_lowercase, string.ascii_uppercase):
            if char in alphabet:
                return alphabet[:letters]
        if char in string.digits:
            return string.digits
        nearby_chars = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
        return [
            candidate
            for candidate in nearby_chars
            if _character_class(candidate) == _character_class(char)
        ]

    return "".join(rng.choice(get_replacements(char)) for char in value)


def _character_class(char: str) -> tuple:
    return (
        _get_unicode_script(char),
        unicodedata.category(char),
        char.swapcase().swapcase() == char,
    )


def _get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]
