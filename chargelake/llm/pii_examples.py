"""Synthetic labelled sentences used to train the default PII model.

They substitute for an annotated corpus. No value here belongs to a real person.
"""

import random
import re
import string

from chargelake.llm.spans import Span

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """Alice Ana Andrew Anna Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
Emily Emma Hans Isabel James Jane Javier Jean Jennifer Jessica John Jorge Joseph Juan Julia Karen Klaus Laura Linda
Luis Lukas Maria Marie Mary Michael Miguel Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie
Stefan Susan Thomas William""".split()

# Vocabularies for the word-class features.
TITLES = "Dr Frau Herr Mme Mr Mrs Ms Prof Sr Sra".split()
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
MONTHS = "January February March April May June July August September October November December".split()

# Template syntax: # is a digit, ~ an uppercase letter, {...} a sampled placeholder, and guillemets enclose the entity.
_ENTITY_TEMPLATES = {
    "email": (
        "«{word}@{word}.{tld}»",
        "«{word}.{word}@{word}.{word}.{tld}»",
        "«{word}.##@{word}#.{word}.{tld}»",
        "write to «{word}_{word}##@{word}-{word}.{tld}»",
        "«{word} at {word} dot {tld}»",
        "«{word}.{word} at {word} dot {tld}»",
        "«{word} [at] {word} [dot] {tld}»",
        "«{word}(at){word}(dot){tld}»",
    ),
    "phone": (
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "«+###########»",
        "«(###) ###-####»",
        "«###-###-####»",
        "{call} «###.###.####»",
        "{call} «### ### ####»",
        "{call} «0## #### ####»",
        "{call} «##########»",
    ),
    "ip": (
        "«{octet}.{octet}.{octet}.{octet}»",
        "«{octet}.{octet}.{octet}.{octet}»:####",
    ),
    "card": ("«{card}»", "card «{card}»"),
    "national_id": (
        "«###-##-####»",
        "SSN «###-##-####»",
        "SSN: «#########»",
        "social security number «### ## ####»",
    ),
    "bank_account": ("«~~## #### #### #### #### ##»", "IBAN «~~####################»"),
    "birth_date": ("{born} «{date}»",),
    "address": (
        "«{number} {Word} {street}»",
        "lives at «{number} {Word} {Word} {street}»",
    ),
    "person": (
        "«{given} {Word}»",
        "{title} «{Word}»",
        "{title} «{given} {Word}»",
        "{named} «{Word} {Word}»",
    ),
    None: (
        "{Word} {Word}",
        "{word}. {Word} {Word} {word}",
        "the {Word} {Word} {Word}, {Word} #.#",
        "this is {Word} {Word}",
        "~~~ {Word} {Word}, version #",
        "~~ ~~-~~ #.#",
        "version #.##.#",
        "{date}",
        "on {date}",
        "updated: {date}",
        "{year}-{year}",
        "pages ###-###",
        "at ##:##",
        "$#,###.##",
        "{number} {word}",
        "{number} {Word} {word}",
        "{number} {number} {number} {number}",
        "order ##########",
        "number #########",
        "ISBN 978-#-###-#####-#",
        "{no_card}",
        "3##.###.4##.###",
        '{word} = "{hex}"',
        "~~~~#~~##~~~#~~~~#~~",
        "@{word}",
        "the dot {word}",
        "{word} at the dot {word}",
    ),
}

_PLACEHOLDER_CHOICES = {
    "born": (
        "born",
        "born on",
        "DOB",
        "DOB:",
        "date of birth:",
        "date of birth is",
        "birthday",
    ),
    "call": ("call", "call me at", "fax", "mobile", "phone", "phone:", "tel.", "tel:"),
    "date": (
        "{year}-0#-1#",
        "1#/0#/{year}",
        "2#.0#.{year}",
        "{month} 1#, {year}",
        "# {month} {year}",
    ),
    "given": GIVEN_NAMES,
    "month": MONTHS,
    "named": ("my name is", "name:", "signed by", "regards,"),
    "number": ("#", "##", "###", "####"),
    "street": STREET_TYPES,
    "title": [*TITLES, *(f"{title}." for title in TITLES)],
    "tld": ("com", "de", "edu", "es", "fr", "io", "net", "org"),
    "year": ("19##", "20##"),
}
_FILLERS = ("{word}",) * 12 + (
    "{word}.",
    "{word},",
    "{word}. {Word}",
    "a",
    "and",
    "at",
    "by",
    "is",
    "of",
    "on",
    "the",
)
_ENDINGS = ("",) * 6 + (".", ".", ",", ",", ";", "!", ")")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def generate_seed_examples(
    per_template: int = 24, per_kind: int = 96
) -> list[tuple[str, list[Span]]]:
    """Generate deterministic (text, spans) examples by filling each template and surrounding it with filler words."""
    rng, examples = random.Random(0), []
    for kind, templates in _ENTITY_TEMPLATES.items():
        for template in templates * max(per_template, per_kind // len(templates)):
            before, after = (
                rng.choices(_FILLERS, k=rng.choice((0, 2, 2, 3))) for _ in range(2)
            )
            annotated = _fill_template(
                " ".join((*before, template + rng.choice(_ENDINGS), *after)), rng
            )
            spans = (
                [(kind, annotated.index("«"), annotated.index("»") - 1)] if kind else []
            )
            examples.append((re.sub("[«»]", "", annotated), spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        r"[#~]|\{\w+\}",
        lambda match: _sample_placeholder_value(match[0].strip("{}"), rng),
        template,
    )


def _sample_placeholder_value(placeholder: str, rng: random.Random) -> str:
    match placeholder:
        case "#":
            return rng.choice(string.digits)
        case "~":
            return rng.choice(string.ascii_uppercase)
        case "word" | "Word":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
            return word.title() if placeholder == "Word" else word
        case "octet":
            return str(rng.randrange(256))
        case "hex":
            return rng.randbytes(10).hex()
        case "card" | "no_card":
            digits = _fill_template("#" * 16, rng)
            while passes_luhn(digits) != (placeholder == "card"):
                digits = _fill_template("#" * 16, rng)
            return rng.choice(("", "", " ", "-")).join(re.findall("....", digits))
    return _fill_template(rng.choice(_PLACEHOLDER_CHOICES[placeholder]), rng)
