"""Generate training examples for an unlabeled corpus by mixing its words with synthetic PII and hard negatives."""

import random
import re
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from pingtrail.llm.documents import Columns, map_batches
from pingtrail.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from pingtrail.llm.pii.patterns import (
    Finding,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from pingtrail.llm.texts import TextBatch
from pingtrail.llm.training import sample_texts

# Template placeholders: each expands to a random character from its alphabet, and ~ to a word from the text.
_ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Formats that count as PII even without a preceding context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~ @ ~.de",
        "~.##@~#.~.com",
        "~{at}~{dot}fr",
    ),
    "ip": (
        "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "2a0&:&&&::&",
    ),
    "card": (
        "4###.####.####.####",
        "5###/####/####/####",
        "4### #### #### ####",
        "37##-######-#####",
    ),
    "phone": (
        *(
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "1-%##-###-####",
            "+1 (%##) ###-####",
            "+%# %## #######",
        ),
        *(
            "0% ## ## ## ##",
            "0%.##.##.##.##",
            "0%## #######",
            "0%##/######",
            "0%# #### ####",
            "00%# %## #######",
        ),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00 #### #### #### #### ####",
    ),
}
# Formats that count as PII only when preceded by a context keyword for their kind.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "card": ("4############",),
    "phone": ("%#########", "0%########", "%##-####", "%## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("&" * 32, "&" * 40, "&" * 64, "#" + "*" * 23, "**_#" + "*" * 35),
}
# Non-PII formats that produce candidates: dates, times, amounts, versions, ISBNs, lists, identifiers and prose.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "19##-20##",
        "20##-0%-2# 1#:3#:0#",
        "1#:2#:5#",
        "%#:%#:%#:%#",
    ),
    *(
        "%.###.###",
        "% ### ### ###",
        "%#####.##",
        "%#.######",
        "0.#########",
        "%.#.####.###",
        "%##.%##.%##.%###",
    ),
    *(
        "978-%-###-#####-#",
        "%-###-#####-#",
        "% % % % % % % %",
        "%# %# %# %# %#",
        "%## %## %## %##",
        "19## 20## 20##",
    ),
    *(
        "%##.%#.%##.%#",
        "%######",
        "%###########",
        "%####-####",
        "AB## #### ####",
        "~ at ~.~",
        "~_~_%#_~",
        "~/~/%##/~",
    ),
    *(
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "&&:&&:&&:&&:&&:&&",
        "&::&",
        "~ at %.##",
        "~@%.#.#",
        "~~~%~",
    ),
)
_WORD = re.compile(r"[^\W\d_]{1,20}")
_FALLBACK_WORDS = ("lorem", "ipsum", "dolor", "sit", "amet")


def generate_synthetic_examples(
    docs: DataFrame, max_examples: int = 4000, max_docs: int = 200
) -> DataFrame:
    """Generate up to ``max_examples`` rows of ``text`` and ``spans`` using words from at most ``max_docs`` documents.

    The output is deterministic for a given set of documents. Documents with a null ID are skipped.
    """
    sample = sample_texts(
        docs.select("doc_id", "text"), docs.select("doc_id"), max_docs
    )
    generate = partial(
        _generate_example_batches, lines_per_text=max_examples // max(sample.count(), 1)
    )
    return map_batches(
        sample,
        generate,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def _generate_example_batches(
    batches: Iterator[pa.RecordBatch], lines_per_text: int
) -> Iterator[Columns]:
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), TextBatch.of(batch["text"]).decoded()
        ):
            rng, words = random.Random(doc_id), _WORD.findall(text) or list(
                _FALLBACK_WORDS
            )
            lines = [_generate_line(rng, words) for _ in range(lines_per_text)]
            yield {
                "text": [line for line, _ in lines],
                "spans": [spans for _, spans in lines],
            }


def _generate_line(rng: random.Random, words: list[str]) -> tuple[str, list[Finding]]:
    kind, value, keywords = _sample_value(rng, words)
    keyword = rng.choice(keywords)
    opening, closing = rng.choice(
        [(" ", ""), (": ", ""), (" is ", ""), (' = "', '"'), ("=", ""), (". ", "")]
    )
    prefix = (
        rng.choice([keyword, keyword.title(), keyword.upper()]) + opening
        if keyword
        else ""
    )
    before = (
        "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(6))) + prefix
    )
    after = (closing if keyword else "") + rng.choice(["", "", ".", ","])
    after += "".join(f" {word}" for word in rng.choices(words, k=rng.randrange(6)))
    return before + value + after, (
        [Finding(kind, len(before), len(before) + len(value))] if kind else []
    )


def _sample_value(
    rng: random.Random, words: list[str]
) -> tuple[str | None, str, tuple[str, ...]]:
    """Sample a PII kind (None for a negative example), a value, and the keywords that may precede it."""
    negative_keywords = rng.choice([("",), NON_PII_KEYWORDS])
    category_draw = rng.random()
    if category_draw < 0.3:
        return (
            None,
            _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng, words),
            negative_keywords,
        )
    templates_by_kind = (
        _UNAMBIGUOUS_TEMPLATES if category_draw < 0.7 else _CONTEXT_DEPENDENT_TEMPLATES
    )
    kind, template = rng.choice(
        [(kind, t) for kind, templates in templates_by_kind.items() for t in templates]
    )
    value = _fill_template(template, rng, words)
    valid_value = _with_check_digits(kind, value)
    if valid_value != value and rng.random() < 0.4:
        return None, value, negative_keywords
    if templates_by_kind is _UNAMBIGUOUS_TEMPLATES:
        return kind, valid_value, rng.choice([("",), CONTEXT_KEYWORDS[kind]])
    return (
        (kind, valid_value, CONTEXT_KEYWORDS[kind])
        if rng.random() < 0.5
        else (None, valid_value, negative_keywords)
    )


def _fill_template(template: str, rng: random.Random, words: list[str]) -> str:
    return "".join(
        rng.choice(words if char == "~" else _ALPHABETS.get(char, char))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1]) + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
