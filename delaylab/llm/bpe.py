"""Byte-pair encoding and decoding using the vocabulary from a ``tokenizer.json`` file.

Token IDs match the ``tokenizers`` library with no added special tokens, truncation or padding. Each task
applies merges only to the distinct words in a batch of texts, then copies their IDs to every occurrence.
"""

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylab.llm.corpus import map_text_batches
from delaylab.llm.merges import MergeTable

# Default split pattern of the byte-level pre-tokenizer, used when the config does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# In the vocabulary, visible Latin-1 bytes map to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_SYMBOLS = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


class BytePairCodec:
    """A byte-level BPE encoder and decoder. The vocabulary is loaded on the driver and shipped to the executors."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        self._inner_bytes = np.array(
            [vocab[symbol] for symbol in BYTE_SYMBOLS], np.int32
        )
        self._last_bytes = np.array(
            [
                vocab[symbol + (model["end_of_word_suffix"] or "")]
                for symbol in BYTE_SYMBOLS
            ]
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitting = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }

        # If the config has no decoder, tokens are emitted verbatim and joined with spaces.
        token_to_bytes, self._separator = (
            (str.encode, b" ")
            if config["decoder"] is None
            else (_symbols_to_bytes, b"")
        )
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        bytes_by_id.update(
            (token_id, token.encode()) for token, token_id in self._special.items()
        )
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        )

    def new_encoder(self) -> Callable[[Iterable[str]], pa.ListArray]:
        """Build a function that encodes texts to token ID lists. Special token strings map to their own IDs."""
        pre_tokenize = _build_pre_tokenizer(self._splitting)
        special_pattern = (
            regex.compile(r"(\L<tokens>)", tokens=list(self._special))
            if self._special
            else None
        )

        def encode_texts(texts: Iterable[str]) -> pa.ListArray:
            words, text_offsets, special_ids = [], [0], []
            for text in texts:
                for segment in (
                    special_pattern.split(text) if special_pattern else [text]
                ):
                    if segment in self._special:
                        words.append(None)
                        special_ids.append([self._special[segment]])
                    else:
                        words += pre_tokenize(segment)
                text_offsets.append(len(words))
            dict_encoded = pa.array(words, pa.string()).dictionary_encode()
            unique_word_ids = self._encode_words(dict_encoded.dictionary)
            id_lookup = pa.concat_arrays(
                [unique_word_ids, pa.array(special_ids, unique_word_ids.type)]
            )
            special_indices = pa.array(
                range(len(unique_word_ids), len(id_lookup)), pa.int32()
            )
            ids_per_word = id_lookup.take(
                pc.replace_with_mask(
                    dict_encoded.indices, dict_encoded.is_null(), special_indices
                )
            )
            return pa.ListArray.from_arrays(
                ids_per_word.offsets.take(text_offsets), ids_per_word.values
            )

        return encode_texts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. A list that is null or contains a null decodes to null."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        joined = pc.binary_join(
            token_bytes, pa.scalar(self._separator, pa.large_binary())
        )
        raw_texts = pc.if_else(ids.is_valid(), joined, None).to_pylist()
        return pa.array(
            [
                None if raw is None else raw.decode(errors="replace")
                for raw in raw_texts
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        raw_bytes = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        lengths = pc.binary_length(words).to_numpy()
        token_ids = self._inner_bytes[raw_bytes]
        last_byte_indices = np.cumsum(lengths) - 1
        token_ids[last_byte_indices] = self._last_bytes[raw_bytes[last_byte_indices]]
        return self._merges.apply(token_ids, lengths)


def encode(
    docs: DataFrame, codec: BytePairCodec, decode_back: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without a shuffle. Null and empty texts yield no tokens.

    If ``decode_back`` is set, the same task adds a ``decoded`` column, avoiding a second JVM-Python round trip.
    """

    def make_batch_fn() -> Callable[[list[str]], list[pa.Array]]:
        encode_texts = codec.new_encoder()

        def encode_batch(texts: list[str]) -> list[pa.Array]:
            ids = encode_texts(texts)
            return [ids, codec.decode(ids)] if decode_back else [ids]

        return encode_batch

    return map_text_batches(
        docs,
        make_batch_fn,
        "ids array<int>, decoded string" if decode_back else "ids array<int>",
    )


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token IDs to text. Invalid UTF-8 bytes become U+FFFD; an unknown ID raises an error."""

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    return decode_batches(ids)


def _symbols_to_bytes(symbols: str) -> bytes:
    return bytes(map(_SYMBOL_TO_BYTE.__getitem__, symbols))


def _get_config_steps(config: dict, section_key: str, steps_key: str) -> list[dict]:
    section = config[section_key]
    return (
        []
        if section is None
        else section[steps_key] if section["type"] == "Sequence" else [section]
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match per-character lowercasing: str.lower() alone maps a word-final capital sigma to its final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Skip single spaces, which are by far the most common match and need no replacement.
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    raise ValueError(f"unsupported normalizer {step}")


def _get_pre_tokenizer_pattern(config: dict) -> str:
    match _get_config_steps(config, "pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer {config['pre_tokenizer']}")


def _build_pre_tokenizer(config: dict) -> Callable[[str], Iterable[str]]:
    """Build a function that normalizes text and splits it into words.

    Python and ``tokenizers`` use different Unicode versions and handle some recently added letters and
    marks differently. Text containing any of these falls back to the library's much slower pre-tokenizer.
    """
    normalizers = [
        _build_normalizer(step)
        for step in _get_config_steps(config, "normalizer", "normalizers")
    ]
    find_words = regex.compile(_get_pre_tokenizer_pattern(config)).findall
    fallback_tokenizer = Tokenizer.from_str(json.dumps(config))

    @cache
    def is_recent_unicode(character: str) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(character) == "Cn"
            and unicodedata.category(character) != "So"
        )

    def pre_tokenize(text: str) -> Iterable[str]:
        if not text.isascii() and any(map(is_recent_unicode, set(text))):
            text = (
                fallback_tokenizer.normalizer.normalize_str(text)
                if normalizers
                else text
            )
            return [
                _symbols_to_bytes(word).decode()
                for word, _ in fallback_tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in normalizers:
            text = normalize(text)
        return find_words(text)

    return pre_tokenize


def _validate_tokenizer_config(config: dict) -> None:
    """Fail fast on the driver if the config uses unsupported options that would produce incorrect encodings."""
    model = config["model"]
    unsupported_options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if model["type"] != "BPE" or unsupported_options:
        raise ValueError(
            f"unsupported model {model['type']} with options {unsupported_options}"
        )
    if config["decoder"] is not None and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder {config['decoder']}")
    for step in _get_config_steps(config, "normalizer", "normalizers"):
        _build_normalizer(step)
    _get_pre_tokenizer_pattern(config)
