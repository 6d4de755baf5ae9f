"""Generate labelled training examples for the PII model by injecting synthetic values into corpus text.

All values are randomly generated, not taken from real people. Hard negatives resemble PII: dates, versions, prices,
order numbers and checksums. An ambiguous value, such as ten bare digits, is labelled PII only after a matching keyword.
"""

import string
from collections.abc import Iterator
from random import Random

from gistmill.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Each placeholder in a template is replaced with a random character from its character set.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_lowercase,
}

# Templates for values that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~~~ [at] ~~~~~~ [dot] com",
        "~~~~~(at)~~~~~~(dot)org",
        "~~~~~~[at]~~~~~.net",
        "~~~~ at ~~~~~~ dot com",
        "~~~.~~~## AT ~~~~ DOT co DOT uk",
        "~~~~ @ ~~~~~~.org",
        "~~~é~@~~ü~~.de",
        "~~~~~.##@~~~~.~~~~~~~.com",
    ),
    "ip": (
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8::%%%:%%%%",
        "fe80::%%%%:%%:%%%%",
        "1##[.]!#[.]#[.]1##",
    ),
    "card": (
        "4###.####.####.####",
        "5### #### #### ####",
        "37## ###### #####",
        "4###############",
    ),
    "phone": (
        "(!##) ###-####",
        "(###)###-####",
        "!##-###-####",
        "!##.###.####",
        "1-!##-###-####",
        "0!# #### ####",
        "0! ## ## ## ##",
        "0!#/#######",
        "00!# ## #######",
        "+ !# ### ### ###",
        "+1 (###) ###-####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00##################",
        "GB00 ^^^^ #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
    ),
    "secret": (
        "~~_~~~~_************************",
        "~~~_************************************",
    ),
}

# Templates for values that are PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "###############",
    ),
    "phone": ("!#########", "###-####", "!## ### ####", "0##########", "!## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "^^^^#^^^#^^#^^^^#^^^"),
}

_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "1#/0#/19##",
    "2#.0#.20##",
    "19##-20##",
    "20##-0#-2# 1#:3#:0#",
    "1#:2#:3#",
    "#.#",
    "#.##.#",
    "!##.!##.3##.9##",
    "1#.#.####.###",
    "#.#.#.#.##",
    "####.##",
    "!# ### ###",
    "978-#-###-#####-#",
    "978##########",
    "## ## ## ##",
    "######",
    "####",
    "############",
    "(19##)",
    "#.##########",
    "^^##############",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~-~~~~~~-~~~-20##-~~~~",
    "~~~~~~_~~~~~_~~~~~~_#",
    "%%:%%:%%:%%:%%:%%",
    "## @ #.##",
)


def generate_synthetic_examples(
    texts: list[str], n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``n_examples`` snippets of ``texts``, each with one injected value and its span if the value is PII."""
    rng = Random(seed)
    words = [
        word for text in texts for word in text.split() if word.strip(".,").isalpha()
    ] or ["and", "so", "on."]
    for _ in range(n_examples):
        kind, keyword_kind, value = _sample_value(rng)
        start = rng.randrange(len(words))
        before = " ".join(words[start : start + rng.randrange(8)])
        after = " ".join(words[start + 8 : start + 14])
        if keyword_kind and rng.random() < 0.3:
            # Add an earlier distractor keyword so the model learns that the nearest keyword takes precedence.
            before = f"{rng.choice(CONTEXT_KEYWORDS[rng.choice(('harmless', *_AMBIGUOUS_TEMPLATES))].split())} {before[:12]}"
        if keyword_kind:
            before += f" {rng.choice(CONTEXT_KEYWORDS[keyword_kind].split())}{rng.choice(('', ':', ' =', ' is', ' number', ' me at'))}"
        opening, closing = rng.choice(
            (("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'))
        )
        prefix = f"{before} {opening}".lstrip()
        yield f"{prefix}{value}{closing} {after}", (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _sample_value(rng: Random) -> tuple[str | None, str | None, str]:
    """Sample ``(kind, keyword_kind, value)``. ``kind`` is None for non-PII, and ``keyword_kind`` is None for no keyword."""
    category = rng.randrange(3)
    if category == 0:
        keyword_kind = rng.choice((None, None, "harmless", rng.choice(PII_KINDS)))
        return None, keyword_kind, _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
    if category == 1:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        keyword_kind = rng.choice((kind, kind, None, None, "harmless"))
        return (
            kind if keyword_kind == kind else None,
            keyword_kind,
            _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng),
        )
    kind = rng.choices(
        PII_KINDS, [len(_UNAMBIGUOUS_TEMPLATES[kind]) + 2 for kind in PII_KINDS]
    )[0]
    value = _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))[:-1]
        value = value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    return kind, rng.choice((kind, None)), value


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(char, char)) for char in template
    )
