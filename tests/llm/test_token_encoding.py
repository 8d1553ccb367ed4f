"""The work of writing token files, and the ids it leads to. Texts and small vocabularies are made up for the tests."""

import random
import zlib
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from kilotrace.llm import pretokens, queries, range_coder, token_files
from kilotrace.llm.range_coder import MAX_VOCABULARY, compress, decompress
from tests.llm.support import EDGE_CASE_TEXTS, random_text

SYNTHETIC_WORDS = [
    "".join(syllables) for syllables in product("ka lo mi ren tu or".split(), repeat=4)
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(pretokens.get_tokenizer_path(queries.TOKENIZER_FILE)).read_text("utf-8")


def make_encoder(definition: str):
    encoder = token_files._DocumentEncoder(definition, 2, False)
    return lambda texts: encoder(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )["ids"].to_pylist()


def assert_matches_reference_tokenizer(definition: str, texts: list[str]) -> None:
    tokenizer = Tokenizer.from_str(definition)
    encode = make_encoder(definition)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert encode([""]) == [[2]]
    assert encode(texts[::2]) == expected[::2]
    assert encode(texts) == expected
    assert encode(texts) == expected


def test_uncached_words_are_batched_into_few_tokenizer_inputs(monkeypatch, definition):
    tokenizer_inputs = []
    encode_batch = Tokenizer.encode_batch_fast

    def encode_batch_spy(tokenizer, texts, **options):
        tokenizer_inputs.extend(texts)
        return encode_batch(tokenizer, texts, **options)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_batch_spy)
    assert_matches_reference_tokenizer(
        definition, [f"{word} ({word}) {word}!\n{word}" for word in SYNTHETIC_WORDS]
    )
    assert 0 < len(tokenizer_inputs) < len(SYNTHETIC_WORDS) / 20


def test_cached_word_lookup_avoids_full_scan(monkeypatch, definition):
    encode = make_encoder(definition)
    searched_values = []
    index_in = pc.index_in
    ids = encode(SYNTHETIC_WORDS)

    def index_in_spy(values, value_set):
        searched_values.extend(values)
        return index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    monkeypatch.delattr(Tokenizer, "encode_batch_fast")
    assert encode(SYNTHETIC_WORDS[:3]) == ids[:3]
    assert len(searched_values) <= 3


def test_mixed_characters_match_reference_tokenizer(definition):
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\0\x1c\x7f\x85\xa0　''.,(@[`{09stdZAé×яΩ漢٣🙂Ā",
        "ll",
        "re",
        "kalomirentu",
    ]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)
    ]
    mid_word_cases = [
        f"a{letter}a {letter}{letter}" for letter in map(chr, range(0x600))
    ]
    length_cases = [f"{'k' * n} {'k' * n}{chr(0) * n}" for n in [*range(20), 5000]]
    assert_matches_reference_tokenizer(
        definition, [*EDGE_CASE_TEXTS[1:], *mixed_texts, *mid_word_cases, *length_cases]
    )


def test_single_word_pattern_agrees_with_reference_pretokenizer():
    words = pa.array([f" a{chr(code_point)}a" for code_point in range(0xD800)])
    for word in words.filter(
        pc.match_substring_regex(words, token_files._SINGLE_WORD_PATTERN)
    ).to_pylist():
        assert len(ByteLevel(add_prefix_space=False).pre_tokenize_str(word)) == 1


def test_splitting_at_word_boundaries_preserves_pretokens():
    pretokenize = regex.compile(pretokens.SPLIT_PATTERN).findall
    for text in map("".join, product("s' \n.1é\xa0", repeat=5)):
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        boundaries = [
            0,
            *np.flatnonzero(
                pretokens.mark_safe_boundaries(data)
                | pretokens.mark_word_boundaries(data)
            ),
            len(raw),
        ]
        assert [
            match
            for a, b in pairwise(boundaries)
            for match in pretokenize(raw[a:b].decode())
        ] == pretokenize(text)


@pytest.mark.parametrize(
    ("tokens", "merges", "options"),
    [
        (["ka"], [("k", "a")], {}),
        (["aĀ"], [("a", "Ā")], {}),
        (["Ġka"], [], {"ignore_merges": True}),
        (["a</w>"], [], {"end_of_word_suffix": "</w>"}),
        (["##a"], [], {"continuing_subword_prefix": "##"}),
    ],
)
def test_custom_byte_level_vocabularies_match_reference_tokenizer(
    tokens, merges, options
):
    vocabulary = {
        token: rank for rank, token in enumerate(sorted(ByteLevel.alphabet()) + tokens)
    }
    tokenizer = Tokenizer(BPE(vocabulary, merges, **options))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(["lo"])
    assert_matches_reference_tokenizer(
        tokenizer.to_str(), ["ka ka mika tuka\0", "kalomi", "lo", "ka lo ka"]
    )


@pytest.mark.parametrize(
    ("capacity", "forgets"), [(1, True), (20, True), (5000, False)]
)
def test_segments_encode_correctly_when_cache_is_full(capacity, forgets):
    rng, cache_misses = random.Random(1), []

    def encode_as_bytes(segments: pa.Array) -> pa.ListArray:
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [list(segment.encode()) for segment in segments.to_pylist()],
            pa.list_(pa.int32()),
        )

    encoder = pretokens.IndexedSegmentEncoder(encode_as_bytes, capacity)
    for n_words in [0, 10, 30, 1] * 10:
        texts = [
            random_text(rng, n_words),
            "",
            random_text(rng, n_words, syllables="a e kalomirentu"),
            "\0" * rng.randrange(20),
        ]
        assert encoder(pa.array(texts), np.zeros(4, bool)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
    assert (len(cache_misses) > len(set(cache_misses))) == forgets


@pytest.mark.parametrize(
    ("vocabulary", "checksum"), [(50_257, 0xCAE50429), (MAX_VOCABULARY, 0x9E7CC415)]
)
def test_compressed_format_is_backward_compatible(vocabulary, checksum):
    ids = np.array(
        [
            zlib.crc32(b"%d" % (n % 7 if n % 5 else n * n % 1009)) % vocabulary
            for n in range(20_000)
        ]
    )
    payload = compress(ids, vocabulary)
    assert zlib.crc32(payload) == checksum
    assert np.array_equal(decompress(payload, len(ids), vocabulary), ids)


def test_multi_lane_block_format_is_backward_compatible():
    ids = np.array(
        [
            zlib.crc32(b"%d" % (n % 11 if n % 3 else n)) % 50_257 >> n % 13
            for n in range(100_001)
        ]
    )
    payload = compress(ids, 50_257)
    assert zlib.crc32(payload) == 0xC71086F5
    assert np.array_equal(decompress(payload, len(ids), 50_257), ids)


def test_carry_propagates_through_max_value_digits():
    digits = np.array([1, 0xFFFF, 0xFFFF, 0xFFFE, 0x3FFFF, 0x10005], np.int32)
    assert range_coder._propagate_carries(digits).tolist() == [2, 0, 0, 2, 0, 5]


def test_floor_divide_is_exact_beyond_double_precision():
    divisors = [1 << 16, 0x9E3779B1, (1 << 32) - 1]
    quotients = [1, 0x2545F491, (1 << 30) - 1]
    dividend, divisor = np.array(
        [
            (q * d + offset, d)
            for q, d, offset in product(quotients, divisors, (-1, 0, 1))
        ]
    ).T
    assert np.array_equal(
        range_coder._floor_divide(dividend, divisor), dividend // divisor
    )


def test_cached_accented_words_are_not_reencoded_next_to_punctuation(
    monkeypatch, definition
):
    encode = make_encoder(definition)
    text = "été, ça (été) café!ça"
    expected = Tokenizer.from_str(definition).encode(
        text, add_special_tokens=False
    ).ids + [2]
    encode(["été", " ça", "ça", " café", ",", " (", ")", "!"])
    monkeypatch.delattr(Tokenizer, "encode_batch_fast")
    assert encode([text]) == [expected]


def test_latin_1_letters_and_symbols_match_reference_tokenizer(definition):
    affixes = ["", "a", "é", "×", "÷", "!", "1", "'", " ", "\n", ".\n"]
    assert_matches_reference_tokenizer(
        definition,
        list(map("".join, product(affixes, map(chr, range(0xA0, 0x102)), affixes))),
    )


def test_segments_without_tokens_do_not_shift_other_segments():
    def encode_vowels(text: str) -> list[int]:
        return [ord(letter) for letter in text if letter in "aeiou"]

    def encode(segments: pa.Array) -> pa.ListArray:
        return pa.array(map(encode_vowels, segments.to_pylist()), pa.list_(pa.int32()))

    encoder = pretokens.IndexedSegmentEncoder(encode, 100)
    texts = ["k", "k kalo r r mi n" * 5000, " r" * 40_000, "tu k"]
    for _ in range(2):
        assert encoder(pa.array(texts), np.zeros(4, bool)).to_pylist() == list(
            map(encode_vowels, texts)
        )
