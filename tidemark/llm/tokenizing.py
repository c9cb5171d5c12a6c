"""Tokenize texts in batches, encoding each distinct word only once.

This optimization applies to BPE tokenizers that lowercase, drop whitespace and use an end-of-word suffix. They
encode a word independently of its context, and most words in a large batch are duplicates. The token ids are
identical to those from encoding the full texts; other tokenizers fall back to full-text encoding.
"""

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

TOKEN_IDS_TYPE = pa.list_(pa.uint16())

# Normalizers and pre-tokenizers required for word-level encoding.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin and Cyrillic letters that the steps above only lowercase, and punctuation that they always split off.
_PLAIN_WORD = (
    r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}\x{400}-\x{481}]+$"
)
_PUNCTUATION = '!"#$%&()*+,-./:;=?@[\\]^_`{}~'

_WORDS_PER_LINE = 128
_TEXTS_PER_CALL = 64


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class BatchTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer with at most 65,536 ids, pickled for tasks as its JSON definition."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_padding()
        self._whole.no_truncation()
        if (size := self._whole.get_vocab_size()) > 2**16:
            raise ValueError(
                f"ids are stored in two bytes, too few for a vocabulary of {size}"
            )

        config = json.loads(definition)
        self.by_word = _supports_word_encoding(config)
        if self.by_word:
            self._bare = Tokenizer(self._whole.model)
            steps = [
                pre_tokenizers.CharDelimiterSplit(" "),
                self._whole.pre_tokenizer[1],
            ]
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
            suffix = config["model"]["end_of_word_suffix"]
            vocabulary = config["model"]["vocab"]
            self._ends_word = np.zeros(2**16, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    @classmethod
    def from_file(cls, path: str) -> "BatchTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        """Encode non-null texts to token ids without adding special tokens.

        Chunks share one word dictionary, but only one chunk at a time is expanded into word strings.
        """
        if not self.by_word or not texts.num_chunks:
            return pa.chunked_array(
                [_encode_texts(self._whole, chunk) for chunk in texts.chunks],
                TOKEN_IDS_TYPE,
            )
        word_lists = map(pc.ascii_split_whitespace, texts.chunks)
        counts, dict_chunks = zip(
            *(
                (words.value_lengths(), words.flatten().dictionary_encode())
                for words in word_lists
            )
        )
        dict_chunks = pa.chunked_array(dict_chunks).unify_dictionaries().chunks
        ids_by_word = self._encode_words(dict_chunks[0].dictionary)
        return pa.chunked_array(
            [
                _concat_lists(ids_by_word.take(words.indices), n)
                for words, n in zip(dict_chunks, counts)
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode ``_PLAIN_WORD`` stems directly; use the full pipeline for trailing punctuation and other words."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, _PLAIN_WORD)
        remainders = pc.dictionary_encode(
            _after(words, pc.if_else(is_plain, pc.binary_length(stems), 0).to_numpy())
        )
        stems = pc.dictionary_encode(pc.if_else(is_plain, pc.utf8_lower(stems), None))
        stem_ids = self._encode_stems(stems.dictionary).take(stems.indices)
        remainder_ids = _encode_texts(self._whole, remainders.dictionary).take(
            remainders.indices
        )
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _concat_lists(
            pa.concat_arrays([stem_ids, remainder_ids]).take(interleaved),
            np.full(len(words), 2),
        )

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        line_offsets = pa.array(
            [*range(0, len(stems), _WORDS_PER_LINE), len(stems)], pa.int32()
        )
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, stems.cast(pa.string())), " "
        )
        ids = _encode_texts(self._bare, lines).flatten()
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)


def _supports_word_encoding(config: dict) -> bool:
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and all(
            token.startswith("<") and len(token.split()) == 1
            for token in special_tokens
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = batched(texts.to_pylist(), _TEXTS_PER_CALL)
    encoded = (
        tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        for batch in batches
    )
    return pa.chunked_array(
        [
            pa.array([encoding.ids for encoding in batch], TOKEN_IDS_TYPE)
            for batch in encoded
        ],
        TOKEN_IDS_TYPE,
    ).combine_chunks()


def _after(words: pa.Array, prefix_lengths: np.ndarray) -> pa.Array:
    """Remove the first ``prefix_lengths[i]`` bytes from each ``words[i]``."""
    _, offsets, data = words.cast(pa.large_string()).buffers()
    split_offsets = np.repeat(np.frombuffer(offsets, np.int64)[: len(words) + 1], 2)[
        :-1
    ]
    split_offsets[1::2] += prefix_lengths
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(split_offsets), data
    ).take(np.arange(1, len(split_offsets), 2))


def _concat_lists(
    lists: pa.ListArray, group_sizes: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.append(0, np.cumsum(group_sizes))), lists.values
    )
