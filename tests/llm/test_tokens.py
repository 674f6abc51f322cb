import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_token_ids, random_text
from wickwork.llm.tokens import default_tokenizer_path, make_text_encoder

EDGE_CASE_FRAGMENTS = [*" \n\x0b\x1c .,!'JIÉΣ1😀", "́", "̌", "̸", "'S", "'ll", "Word"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "x" * 60]
LATIN = "".join(map(chr, range(256)))
FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=3)
    | st.text(LATIN, max_size=5)
)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    encode = make_text_encoder(Path(path).read_text("utf-8"))

    @settings(max_examples=500, deadline=None, database=None)
    @example(" ".join(f"{c} A{c} {c}s a{c}{c}s" for c in LATIN))
    @given(st.lists(FRAGMENTS, max_size=30).map("".join))
    def assert_matches_reference(text):
        texts = [text, "", text[::-1]]
        encoded = [ids + bytes(4) for ids in encode(pa.array(texts)).to_pylist()]
        assert encoded == [reference_token_ids(sample, 0, path) for sample in texts]

    assert_matches_reference()


def test_token_ids_stay_correct_across_cache_evictions():
    encode = make_text_encoder(
        Path(default_tokenizer_path()).read_text("utf-8"), memo_bytes=20_000
    )
    rng = random.Random(1)
    for text in [
        *(random_text(rng, 300) for _ in range(20)),
        "x" * 30_000,
        "",
        "one more",
    ]:
        assert encode(pa.array([text]))[0].as_py() + bytes(4) == reference_token_ids(
            text, 0
        )
