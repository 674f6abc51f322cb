"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill text.

Each text is split at two unit boundaries, and the middle is moved to the end (Bavarian et al.,
"Efficient Training of Language Models to Fill in the Middle", 2022):

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

Texts are never tokenized into units. One wavelet matrix over the character classes of a batch of
texts counts their boundaries and locates the split points, and Spark built-ins assemble the output.
This takes a single scan and no shuffle. All randomness is derived from the seed and the document
id, so task retries are deterministic.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from wickwork.llm.rows import (
    ROW,
    nest_rows,
    slice_by_bytes,
    flatten_bytes,
    unnest_rows,
    utf8,
)
from wickwork.llm.wavelet import WaveletMatrix

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# A character's class is assigned to its last byte; any preceding bytes are `_UNFINISHED`.
_UNFINISHED, _VISIBLE, _SPACE, _LINE_FEED = range(4)
_CLASS_BITS = 2
_BYTE_CLASSES = np.full(256, _VISIBLE, np.uint8)
_BYTE_CLASSES[list(b" \t\v\f\r")], _BYTE_CLASSES[ord("\n")] = _SPACE, _LINE_FEED

# A unit is terminated by a character in one of these classes, or by the end of the text.
_UNIT_ENDS = {
    "line": (_LINE_FEED,),
    "word": (_SPACE, _LINE_FEED),
    "character": (_VISIBLE, _SPACE, _LINE_FEED),
}
_CUT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)
_DRAW_DIGITS = 8


class SentinelTokens(NamedTuple):
    """Tokens that mark the start of the prefix, suffix and middle in the output."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def are_unambiguous(self) -> bool:
        """Whether concatenating text and a sentinel can never form a spurious sentinel."""
        has_nested_token = any(token in other for token, other in permutations(self, 2))
        return not has_nested_token and not any(
            token.endswith(other[:length])
            for token, other in product(self, self)
            for length in range(1, len(other))
        )


@dataclass(frozen=True)
class InfillConfig:
    """Configuration for the FIM transformation.

    `percent` of the texts are transformed, and `suffix_first_percent` of those use SPM order.
    `unit` is "line" (including its line feed), "word" (including one trailing ASCII whitespace
    character) or "character" (a code point).
    """

    unit: str = "line"
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 0
    markers: SentinelTokens = SentinelTokens()

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_ENDS:
            raise ValueError(
                f"the unit is one of {', '.join(_UNIT_ENDS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages lie in 0 to 100")
        if not self.markers.are_unambiguous:
            raise ValueError(
                f"{self.markers} overlap, so an output could not be restored"
            )


def fill_in_middle(
    docs: DataFrame, settings: InfillConfig = InfillConfig()
) -> DataFrame:
    """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the `output` to train on.

    Each split point can be any of the `n_units + 1` boundaries, so any part may be empty. Texts
    that are empty, contain a sentinel or are not sampled stay `plain`, with null lengths. Null
    texts are treated as empty, and very long texts are split like any other. Rows with the same id
    (including null) get the same random draws, so duplicate rows produce identical output. Empty
    input yields no rows. The added columns overwrite any of the same name; all others are kept.
    """
    first_draw, second_draw, sample_draw, order_draw = _random_draws(settings.seed)
    text = utf8(col(ROW)["text"])
    cuts = col("cuts")
    sentinels = settings.markers
    skip_fim = (cuts["n_units"] == 0) | (col("chosen") % 100 >= settings.percent)
    for sentinel in sentinels:
        skip_fim |= text.cast("string").contains(sentinel)
    form = (
        when(skip_fim, PLAIN)
        .when(col("order") % 100 < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    is_fim = col("form") != PLAIN
    output_cols = {
        "n_units": cuts["n_units"],
        "prefix_chars": when(is_fim, cuts["prefix_chars"]),
        "middle_chars": when(is_fim, cuts["middle_chars"]),
        "output": _assemble_output(text, cuts, col("form"), sentinels),
    }
    cuts_expr = _compute_cuts(utf8("text"), first_draw, second_draw, settings.unit)
    nested_docs = nest_rows(docs, cuts=cuts_expr, chosen=sample_draw, order=order_draw)
    transformed = nested_docs.withColumn("form", form).withColumns(output_cols)
    return unnest_rows(
        transformed, "n_units", "form", "prefix_chars", "middle_chars", "output"
    )


def restore_text(
    output: Column, form: Column, sentinels: SentinelTokens = SentinelTokens()
) -> Column:
    """Invert `fill_in_middle`, reconstructing the exact original text from its output."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    def reassemble(prefix_end_token: str, suffix_end_token: str) -> Column:
        middle = substring_index(output, sentinels.middle, -1)
        prefix = extract_between(sentinels.prefix, prefix_end_token)
        return concat(
            prefix, middle, extract_between(sentinels.suffix, suffix_end_token)
        )

    return (
        when(form == PREFIX_FIRST, reassemble(sentinels.suffix, sentinels.middle))
        .when(form == SUFFIX_FIRST, reassemble(sentinels.middle, sentinels.prefix))
        .otherwise(output)
    )


def locate_cuts(texts: pa.Array, draws: np.ndarray, unit: str) -> np.ndarray:
    """Compute split points from random `draws` of shape `(2, len(texts))`.

    Returns an array with one row per field in `_CUT_FIELDS` and one column per text.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends = offsets[:-1], offsets[1:]
    is_continued = np.append(data[1:] & 0xC0 == 0x80, False)
    is_continued[ends - 1] = False
    matrix = WaveletMatrix(
        np.where(is_continued, _UNFINISHED, _BYTE_CLASSES[data]), _CLASS_BITS
    )

    unit_ends = _UNIT_ENDS[unit]
    character_ends = _UNIT_ENDS["character"]
    n_units = matrix.count(unit_ends, starts, np.maximum(starts, ends - 1)) + (
        starts < ends
    )
    boundaries = np.sort(draws % (n_units + 1), axis=0)
    mid_starts, mid_ends = (
        matrix.select(unit_ends, starts, ends, count) for count in boundaries
    )
    spans = (starts, mid_starts), (mid_starts, mid_ends)
    char_counts = (matrix.count(character_ends, *span) for span in spans)
    return np.stack([n_units, mid_starts - starts, mid_ends - mid_starts, *char_counts])


def _random_draws(seed: int) -> list[Column]:
    """Derive four independent 32-bit pseudorandom values from the seed and `doc_id`."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    hex_chunks = (
        substring(digest, 1 + _DRAW_DIGITS * n, _DRAW_DIGITS) for n in range(4)
    )
    return [conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]


def _compute_cuts(
    text: Column, first_draw: Column, second_draw: Column, unit: str
) -> Column:
    def locate(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        results = [
            locate_cuts(texts[rows], draws[:, rows], unit)
            for rows in slice_by_bytes(texts)
        ]
        return pa.StructArray.from_arrays(list(np.hstack(results)), _CUT_FIELDS)

    result_type = ", ".join(f"{name} long" for name in _CUT_FIELDS)
    return arrow_udf(locate, result_type)(text, first_draw, second_draw)


def _assemble_output(
    text: Column, cuts: Column, form: Column, sentinels: SentinelTokens
) -> Column:
    def format_span(sentinel: str, start: Column, length: Column) -> Column:
        return concat(lit(sentinel), substring(text, start + 1, length).cast("string"))

    prefix_bytes = cuts["prefix_bytes"]
    middle_bytes = cuts["middle_bytes"]
    prefix = format_span(sentinels.prefix, lit(0), prefix_bytes)
    middle = format_span(sentinels.middle, prefix_bytes, middle_bytes)
    suffix = format_span(sentinels.suffix, prefix_bytes + middle_bytes, F.length(text))
    return (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text.cast("string"))
    )
