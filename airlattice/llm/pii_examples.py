"""Generate training examples for an unlabeled corpus by inserting synthetic PII into its text.

Hard negatives that resemble PII, such as dates and version numbers, are inserted without labels.
"""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.llm.pii import passes_luhn
from airlattice.llm.tasks import bounded_sample, apply_to_sample
from airlattice.runtime import stash

# Templates by entity kind. "#" is a digit and "{a|b}" is a random choice. Placeholders in angle
# brackets are a word (w), a capitalized word (W), an uppercase letter (A), an octet from 0 to 255
# (o), 4 hex digits (h) or 40 hex digits (H).
_TOP_LEVEL_DOMAINS = "{com|org|net|edu|de|fr|es|io}"
_BARE_NAME = "<W> <W>"
PII_TEMPLATES = {
    "email": (
        "<w>{|.<w>|_<w>|.##|##|+<w>|-<w>}@{<w>|<w>#}{|.<w>|-<w>}." + _TOP_LEVEL_DOMAINS,
        "<w>{|.<w>|##}{ [at] | (at) |[at]|(at)| @ }<w>{ [dot] | (dot) |[dot]|.}"
        + _TOP_LEVEL_DOMAINS,
        "<w>{|.<w>|##} at <w> dot " + _TOP_LEVEL_DOMAINS,
    ),
    "ip": ("<o>.<o>.<o>.<o>", "{<h>:<h>:<h>:<h>:<h>:<h>:<h>:<h>|<o>.<o>.<o>.<o>}"),
    "card": (
        "{################|#### #### #### ####|####-####-####-####}",
        "{################|3### ###### #####|3##############|####.####.####.####}",
    ),
    "phone": (
        "+{#|##} {(###) ###-####|### ### ####|## #### ####|# ## ## ## ##|### #######}",
        "{(###) ###-####|###-###-####|###.###.####|1-###-###-####|+###########}",
        "{0# ## ## ## ##|0## #### ####|0### #######|(0##) #### ####}",
    ),
    "address": (
        "{#|##|###|####} <W>{| <W>} {Street|Road|Avenue|Lane|Drive|Boulevard|St|Rd|Ave}",
        "{#|##|###} {rue|avenue|boulevard} <W>",
    ),
    "iban": (
        "<A><A>## #### #### #### ####{| ##| ####}",
        "<A><A>####################{|##}",
    ),
    "person": ("{Mr|Mrs|Ms|Dr|Prof}{.|} <W>{| <W>}", _BARE_NAME),
    "ssn": ("###-##-####",),
}
CONTEXT_CUES = {
    "email": "{email|mail:|contact|write to}",
    "ip": "{ip|IP:|host|from}",
    "card": "{card|card:|Visa|paid with}",
    "phone": "{phone|Tel.|tel:|call|fax}",
    "address": "{at|address:|lives at}",
    "iban": "{IBAN|IBAN:|account}",
    "person": "{by|dear|with}",
    "ssn": "{SSN|ssn:|number}",
}
# A name without a title can only be recognized from the preceding context.
NAME_CUES = "{my name is|My name is|I am|Name:|signed|Signed,|Regards,|Sincerely,|written by|Dear}"
HARD_NEGATIVES = (
    "{|the |in |of |by |is }<W> <W>{| <W>}",
    "{#|##|###|####|#####|######|########|##########|#########################}",
    "{19|20}##{|-0#-1#|-0#-2# 1#:##:##|-20##|/0#/2#}",
    "{1#/0#/20##|2#.0#.19##|#:##|1#:##:##|# <W> 20##|<W> ##, 20##}",
    "{version |Version |v|release |<A><A>-<A><A> |<W>, Version }{#|#.#|#.#.#|#.##.#|#.#.####.###}",
    "{$|€|}{#.##|##.##|#,###|###,###.##|#,###,###|#.######|### ###}{|%| km}",
    "{3##|9##}.<o>.{4##|<o>}.{<o>|7##}",
    '{<H>|<h><h>|<h><h>-<h>-<h>-<h>-<h><h><h>|<w> = "<H>"|<A><A><A><A>#<A><A>##<A><A><A>#<A>}',
    "{ISBN 978-#-###-#####-#|pp. ###-###|No. #####|[##]|(20##)|#-#|+#|+##.#|<A>##|<w>#}",
    "{@<w>|<w> at <w>|<w> @ #.##|<w> at the <w>}",
    "{<w>.com/<w>/###|##.####, -##.####|# # # #|## ## ##|## <W> <w>|#. <W> <W>}",
    "{################|#### #### #### ####|###############|#############}",
)

_FILLER = "the quiet river runs past an old mill, and few people know where it ends. So it goes"
_POSSIBLE_PII = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]|(?:Mrs?|Ms|Dr|Prof)\b")
_SLOT = re.compile(r"#|<(\w)>")
_CHOICE = re.compile(r"\{([^{}]*)\}")


def generate_synthetic_examples(
    docs: DataFrame,
    text: str = "text",
    count: int = 5000,
    max_texts: int = 300,
    max_chars: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` examples for ``fit_pii`` using words from a sample of ``docs``.

    The sample is limited by ``max_texts`` and ``max_chars``. Null texts are skipped, and empty
    input falls back to a short built-in English text.
    """
    texts = docs.select(F.col(text).alias("text"))
    texts = texts.withColumns({"draw": F.xxhash64("text"), "chars": F.length("text")})

    def generate_batch(sample: pa.Table) -> pa.RecordBatch:
        generator = ExampleGenerator(sample["text"].to_pylist(), seed)
        lines, spans = zip(*(generator.example() for _ in range(count)), strict=True)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
        return pa.record_batch([lines, spans], schema=schema)

    output_schema = (
        "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    return stash(
        apply_to_sample(
            bounded_sample(texts, max_texts, max_chars), generate_batch, output_schema
        )
    )


class ExampleGenerator:
    """Generates labeled lines from source texts, excluding source lines that may contain PII."""

    def __init__(self, texts: list[str], seed: int):
        self._random = Random(seed)
        lines = (line for text in [_FILLER, *texts] for line in text.splitlines())
        clean_lines = (line for line in lines if not _POSSIBLE_PII.search(line))
        self._prose = [word for line in clean_lines for word in line.split()]
        self._names = [
            word.lower() for word in self._prose if word.isalpha() and len(word) > 2
        ]

    def example(self) -> tuple[str, list[tuple[str, int, int]]]:
        """Return a line with up to three inserted values, and the spans of those that are PII."""
        rng = self._random
        line, spans = self._some_prose(), []
        for _ in range(rng.choice([1, 1, 2, 3])):
            kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.55 else None
            template = self._choose(
                rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVES)
            )
            prefix, suffix = rng.choice([("", "")] * 12 + ["()", "<>", '""'])
            if kind and template == _BARE_NAME:
                prefix, suffix = self._fill(NAME_CUES) + " ", ""
            elif kind and rng.random() < 0.25:
                line += self._fill(CONTEXT_CUES[kind]) + " "
            value = self._value(template, kind)
            line += prefix
            if kind:
                spans.append((kind, len(line), len(line) + len(value)))
            line += value + suffix + rng.choice([" "] * 5 + [". ", ", ", "; ", "! "])
            line += self._some_prose()
        return (line + self._some_prose(rng.choice([1, 1, 60]))).rstrip(), spans

    def _value(self, template: str, kind: str | None) -> str:
        while True:
            value = self._fill(template)
            digits = re.sub("[^0-9]", "", value)
            is_card = 13 <= len(digits) <= 19 and passes_luhn(digits)
            if is_card == (kind == "card"):
                return value

    def _some_prose(self, word_limit: int = 5) -> str:
        start = self._random.randrange(len(self._prose))
        return "".join(
            f"{word} "
            for word in self._prose[start : start + self._random.randrange(word_limit)]
        )

    def _choose(self, template: str) -> str:
        return _CHOICE.sub(
            lambda match: self._random.choice(match[1].split("|")), template
        )

    def _fill(self, template: str) -> str:
        rng = self._random
        generators = {
            None: lambda: rng.choice(string.digits),
            "w": lambda: rng.choice(self._names),
            "W": lambda: rng.choice(self._names).capitalize(),
            "A": lambda: rng.choice(string.ascii_uppercase),
            "o": lambda: str(rng.randrange(256)),
            "h": lambda: f"{rng.getrandbits(16):04x}",
            "H": lambda: format(rng.getrandbits(160), rng.choice(["040x", "040X"])),
        }
        return _SLOT.sub(lambda match: generators[match[1]](), self._choose(template))
