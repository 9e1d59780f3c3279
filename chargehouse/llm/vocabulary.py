"""BPE tokenization that encodes each distinct word in a batch only once.

Plain words of Latin letters, which make up nearly all of a Latin-script corpus, use the vectorized
implementation in `merges`. Everything else falls back to the `tokenizers` library, whose tables
define character classes and normalization. Token ids are serialized as little-endian unsigned
32-bit integers.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chargehouse.llm.batches import to_binary_array, flatten_bytes, to_list_array
from chargehouse.llm.merges import BpeMerges

TOKEN_ID_DTYPE = np.dtype("<u4")

# Matches the first byte of a UTF-8 character that cannot be whitespace.
_NON_SPACE_BYTE = rb"[^\x00-\x20\xc2\xe1-\xe3]"
WORD_START = re.compile(rb" (?=%b)" % _NON_SPACE_BYTE)

_IS_VISIBLE, _IS_LETTER, _IS_PUNCTUATION = (
    np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])
    for pattern in (_NON_SPACE_BYTE, rb"[A-Za-z]", rb'[!"#$%&()*,./:;?-]')
)
_LATIN_LETTERS = [
    chr(code_point) for code_point in range(0x180) if chr(code_point).isalpha()
]
_MAX_PLAIN_WORD_LENGTH = 40
_PROBE_TEXT = (
    "It's one  test of the\n\nwords, 12 345 ... in a (row)\nÉté 東京 ".encode()
)


class Vocabulary:
    """A BPE tokenizer loaded from a `tokenizers` JSON file. It must not merge across words."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"The tokenizer must be BPE without {', '.join(unsupported_options)}."
            )
        if not config["pre_tokenizer"] or any(
            map(_affects_pretokenization, added_tokens)
        ):
            raise ValueError(
                "The tokenizer must encode each word independently of the others."
            )

        # The library splits on added tokens first, so whitespace before one is trailing whitespace.
        self._opens_word = _IS_VISIBLE.copy()
        self._opens_word[[token["content"].encode()[0] for token in added_tokens]] = (
            False
        )

        ids = range(self._tokenizer.get_vocab_size())
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids))
        self._merges = BpeMerges(model["vocab"], model["merges"])
        self._learn_letters(model["vocab"], model["end_of_word_suffix"] or "")
        if self.encode([_PROBE_TEXT]) != self.encode_directly([_PROBE_TEXT]):
            raise ValueError(
                "The tokenizer does not split words at spaces and punctuation."
            )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text. Optimized for batches with many words."""
        words, text_offsets = _pretokenize(texts, self._opens_word)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.view(pa.string())
        is_plain = pc.match_substring_regex(distinct_words, self._plain_word)
        fallback_ids = self.encode_directly(
            encoded.dictionary.filter(pc.invert(is_plain)).to_pylist()
        )
        plain_ids = self._encode_plain(distinct_words.filter(is_plain))
        ids = pc.replace_with_mask(
            pa.nulls(len(distinct_words), pa.binary()), is_plain, plain_ids
        )
        ids = pc.replace_with_mask(
            ids, pc.invert(is_plain), pa.array(fallback_ids, pa.binary())
        )
        data, word_offsets = flatten_bytes(ids.take(encoded.indices))
        return to_binary_array(data, word_offsets[text_offsets]).to_pylist()

    def encode_directly(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the same result as `encode`, using only the `tokenizers` library."""
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text, keeping special tokens and skipping unknown ids."""
        data, offsets = flatten_bytes(token_ids)
        ids, offsets = data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        if self._tokenizer.decoder is None and ids.max(initial=0) < len(self._tokens):
            if not (tokens := self._tokens.take(ids)).null_count:
                return pc.binary_join(to_list_array(tokens, offsets), " ")
        rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        return pa.array(
            self._tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    def _learn_letters(self, vocab: dict[str, int], suffix: str) -> None:
        """Build lookup tables that map each letter, and a word's leading space, to BPE symbols."""
        char_to_symbols = {}
        for letter in _LATIN_LETTERS:
            symbols = "".join(self._spell(letter))
            in_vocab = all(
                symbol in vocab and symbol + suffix in vocab for symbol in symbols
            )
            if symbols and in_vocab and self._spell(f"a{letter}a") == [f"a{symbols}a"]:
                char_to_symbols[letter] = symbols
        self._plain_word = (
            f"^ ?[a{''.join(char_to_symbols)}]{{1,{_MAX_PLAIN_WORD_LENGTH}}}$"
        )
        char_to_symbols[" "] = "".join(self._spell(" a")).removesuffix("a")
        self._spellings = str.maketrans({**char_to_symbols, "\n": "\n"})

        symbols = set("".join(char_to_symbols.values())) | {"a"}
        self._symbol_ids = np.zeros((2, ord(max(symbols)) + 1), np.int32)
        for symbol in symbols:
            self._symbol_ids[:, ord(symbol)] = vocab.get(symbol, 0), vocab.get(
                symbol + suffix, 0
            )

    def _spell(self, text: str) -> list[str]:
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).translate(
            self._spellings
        )
        code_points = np.frombuffer(lines.encode("utf-32-le"), "<u4")
        newlines = np.flatnonzero(code_points == ord("\n"))
        inner_ids, end_of_word_ids = self._symbol_ids
        tokens = inner_ids.take(code_points)
        tokens[newlines - 1] = end_of_word_ids.take(code_points[newlines - 1])
        offsets = np.append(0, newlines - np.arange(len(newlines)))
        tokens, offsets = self._merges.apply(np.delete(tokens, newlines), offsets)
        return to_binary_array(tokens.astype(TOKEN_ID_DTYPE), offsets)


def _pretokenize(
    texts: Sequence[bytes], can_start_word: np.ndarray = _IS_VISIBLE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Splits before a word's leading space, on both sides of a newline that precedes a word, and
    between a letter and punctuation.
    """
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    # A text's trailing whitespace does not belong to the next text's first word.
    before_word = can_start_word.take(data[1:]) & ~is_start[1:-1]
    line_break = before_word & (data[:-1] == ord("\n"))
    is_start[:-2] |= line_break | before_word & (data[:-1] == ord(" "))
    is_start[1:-1] |= line_break | _IS_LETTER.take(data[:-1]) & _IS_PUNCTUATION.take(
        data[1:]
    )
    word_offsets = np.flatnonzero(is_start)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _affects_pretokenization(added_token: dict) -> bool:
    """Check if an added token strips whitespace, spans a word boundary, or fits in a plain word."""
    content = added_token["content"]
    has_boundary_option = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        has_boundary_option
        or content.strip().isalpha()
        or len(_pretokenize([f"{content}a".encode()])[0]) > 1
    )
