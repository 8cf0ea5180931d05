"""Synthetic labelled sentences for training the span model on PII that the patterns miss.

All values are randomly generated from templates, so none is real personal data. In a template, `#`
is a digit, `^` an uppercase letter, `%` a hex digit, `*` an alphanumeric character, `~` a random
word and `!` a capitalised random word; a backslash escapes the next character.
"""

import random
import re
import string
from collections.abc import Iterator

from meterhouse.llm.pii_patterns import Span, extract_digits, passes_luhn

_GENERIC_CONTEXTS = ["{}"]

# Entries are (kind, value templates, context templates). Kind None marks non-PII hard negatives.
_EXAMPLE_TEMPLATES = [
    (
        "email",
        ["~@~.com", "~.##@~#.~.org", "~_~@~.net"],
        ["{}", "write to {}", "Email: {}"],
    ),
    (
        "email",
        [
            "~ [at] ~.com",
            "~(at)~.org",
            "~.~ (at) ~.net",
            "~ at ~ dot com",
            "~ at ~ dot org",
        ],
        ["{}", "write to {}", "Email: {}"],
    ),
    (
        "ip",
        ["1##.##.#.1##", "##.1##.##.#", "%%%%:%%%::%%:%%%%", "%%%%:" * 7 + "%%"],
        _GENERIC_CONTEXTS,
    ),
    (
        "card",
        ["4" + "#" * 15, "5### #### #### ####", "4###-####-####-####"],
        _GENERIC_CONTEXTS,
    ),
    (
        "card",
        ["37## ###### #####", "37" + "#" * 13, "4###.####.####.####"],
        ["card {}", "Card: {}"],
    ),
    (
        "phone",
        ["+1 (###) ###-####", "+## ## #### ####", "+###########", "+#-###-###-####"],
        _GENERIC_CONTEXTS,
    ),
    (
        "phone",
        ["(###) ###-####", "###-###-####", "###.###.####"],
        ["{}", "call {}", "Phone: {}"],
    ),
    (
        "phone",
        ["0## #### ####", "0### ######", "###-####"],
        ["call {}", "Tel. {}", "phone: {}"],
    ),
    ("national_id", ["###-##-####"], ["{}", "SSN {}", "social security number is {}"]),
    (
        "iban",
        ["DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "DE" + "#" * 20],
        ["{}", "IBAN {}"],
    ),
    (
        "birth_date",
        ["19##-0#-1#", "1#/0#/19##", "2# ! 19##"],
        ["born {}", "born on {}", "DOB: {}"],
    ),
    (
        "address",
        [
            f"{n} {name} {street_type}"
            for n in ("##", "###", "####")
            for name in ("!", "! !")
            for street_type in (
                "Street",
                "Avenue",
                "Road",
                "Lane",
                "Drive",
                "St",
                "Ave",
            )
        ],
        ["{}", "lives at {}", "Address: {}"],
    ),
    (
        "name",
        ["!", "! !"],
        ["Mr. {}", "Mrs. {}", "Ms {}", "Dr. {}", "Prof. {}", "Mr {}"],
    ),
    (
        "name",
        ["! !", "! !", "! ^. !", "! !-!"],
        [
            "my name is {}",
            "Name: {}",
            "Dear {},",
            "contact {}",
            "Regards, {}",
            "Patient {}",
            "signed {}",
        ],
    ),
    (
        "secret",
        [
            "AKIA^^^#^^^^#^^^^^^^",
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
        ],
        _GENERIC_CONTEXTS,
    ),
    (
        "secret",
        ["%" * 40, "%" * 32, "%" * 18, "*" * 24, "*" * 12, "!##", "~####"],
        [
            "password={}",
            "Password: {}",
            'token = "{}"',
            "api_key={}",
            "secret: '{}'",
            "token={}",
        ],
    ),
    (
        None,
        ["#", "##", "###", "19##", "20##", "#.#", "##.##", "#,###", "##\\%", "$##.##"],
        _GENERIC_CONTEXTS,
    ),
    (
        None,
        ["#", "#.#", "#.#.#", "#.##.#"],
        [
            "Version {}.",
            "the ! License, version {}.",
            "! ! ! {}",
            "^^ ^^-^^ {}.",
            "section {}",
        ],
    ),
    (
        None,
        ["20##-0#-1#", "1#/0#/20##", "2# ! 19##", "1#:##", "19##-20##"],
        ["{}", "on {}", "since {}"],
    ),
    (
        None,
        ["#" * 6, "#" * 10, "#" * 16, "#### #### #### ####", "978-#-###-#####-#"],
        ["{}", "order {}"],
    ),
    (
        None,
        ["3##.##.4##.#", "#.#.#.#.#", "+##", "+# ###", "## ## ## ##", "@~", "~@~"],
        _GENERIC_CONTEXTS,
    ),
    (
        None,
        ["%" * 40, "%" * 32, "%" * 8, "^##", "~#"],
        ["commit {}", "checksum {}", "model {}", "{}"],
    ),
    (
        None,
        [
            "Dear Customer",
            "Contact Us",
            "## ! !",
            "### !",
            "the dot",
            "key: ~",
            "a dot on",
        ],
        _GENERIC_CONTEXTS,
    ),
]

_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_STOP_WORDS = (
    "the of and a to in is was for on with as by at from that it or this".split()
)


def _word(rng: random.Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in syllables
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        symbol = match[0]
        if symbol in _PLACEHOLDER_CHARSETS:
            return rng.choice(_PLACEHOLDER_CHARSETS[symbol])
        return {"~": _word(rng), "!": _word(rng).title()}.get(symbol, symbol[-1])

    return re.sub(r"\\.|[#^%*~!]", replace_placeholder, template)


def _with_checksum(kind: str | None, value: str) -> str:
    """Give cards and IBANs a valid checksum, and make card-length negatives fail the Luhn check."""
    if kind == "iban":
        rearranged = value[4:].replace(" ", "") + value[:2] + "00"
        remainder = int("".join(str(int(char, 36)) for char in rearranged)) % 97
        return f"{value[:2]}{98 - remainder:02}{value[4:]}"
    if kind == "card" or (kind is None and re.fullmatch("[0-9 -]{13,}", value)):
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            v for v in candidates if passes_luhn(extract_digits(v)) == (kind == "card")
        )
    return value


def _generate_filler_text(rng: random.Random, num_words: int) -> str:
    text = ""
    for _ in range(num_words):
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.35 else _word(rng)
        starts_sentence = text.endswith((". ", "\n")) or rng.random() < 0.03
        text += word.title() if starts_sentence else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
    return text


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences containing one or two generated values, with spans for those that are PII."""
    rng = random.Random(seed)
    for _ in range(count):
        text = _generate_filler_text(rng, rng.randint(0, 8))
        spans = []
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind, value_templates, contexts = rng.choice(_EXAMPLE_TEMPLATES)
            prefix, _, suffix = _fill_template(rng.choice(contexts), rng).partition(
                "{}"
            )
            value = _with_checksum(
                kind, _fill_template(rng.choice(value_templates), rng)
            )
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            separator = rng.choices([" ", ". ", ", ", "\n"], [70, 15, 10, 5])[0]
            text += (
                prefix
                + value
                + suffix
                + separator
                + _generate_filler_text(rng, rng.randint(0, 8))
            )
        yield text.rstrip(), spans
