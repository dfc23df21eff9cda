"""Turning texts into token ids inside tasks, with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import string
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from candlemill.llm.arrays import sizes_to_offsets, flatten_bytes, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
# A task remembers the first words it meets, among which are the frequent ones.
CACHED_WORDS = 200_000
TRAILING_PUNCTUATION = ".,;:!?"

# A made-up text on which encoding by word must agree with the tokenizer.
_PROBE_TEXT = "The quick, brown Fox's 12 dens:\n\tcafé  naïve?! unheardofwords. (A-b) x"


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON definition, which is sent to the executors, and the id that ends a text.

    Set ``by_word`` for a tokenizer that lower-cases, drops white space and never joins letters with
    the marks after them. A task then encodes most words only once, which is many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> TokenizerSpec:
        """Read the definition from a file, and try out the promise made by ``by_word``."""
        spec = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word and not Encoder(spec).works_by_word():
            raise ValueError(f"{path} does not encode texts word by word")
        return spec


class Encoder:
    """One task's tokenizer, with the words it has met."""

    def __init__(self, spec: TokenizerSpec) -> None:
        self._spec = spec
        self._tokenizer = tokenizers.Tokenizer.from_str(spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each closed by the end id, and the texts' edges."""
        ids, edges = (
            self._by_word(texts) if self._spec.by_word else self._by_text(texts)
        )
        return np.insert(ids, edges[1:], self._spec.end_id), edges + np.arange(
            len(edges)
        )

    def works_by_word(self) -> bool:
        """Whether both ways of encoding agree on a sample."""
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self._by_word(probe)[0], self._by_text(probe)[0])

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._ids(text or ""), TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        # "Word" and "word," are both looked up as "word", followed by their marks, if any.
        letters = pc.ascii_rtrim(vocabulary, TRAILING_PUNCTUATION)
        is_plain = pc.ascii_is_alpha(letters)
        heads = pc.if_else(is_plain, pc.ascii_lower(letters), vocabulary)
        marks = pc.if_else(
            is_plain, pc.ascii_ltrim(vocabulary, string.ascii_letters), ""
        )
        halves = self._look_up(pa.concat_arrays([heads, marks]))
        nothing = pa.scalar(b"", halves.type)
        packed = pc.binary_join_element_wise(
            halves[: len(heads)], halves[len(heads) :], nothing
        )

        data, edges = flatten_bytes(packed.take(words.codes))
        ids = data.view(np.uintc).astype(TOKEN_ID_DTYPE, copy=False)
        return ids, edges[sizes_to_offsets(words.per_text)] // TOKEN_ID_DTYPE.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes. Those not met before are encoded and remembered."""
        known = self._known[:CACHED_WORDS]
        known_ids = self._known_ids[:CACHED_WORDS]
        numbered = pa.concat_arrays([known, words]).dictionary_encode()
        new_words = numbered.dictionary[len(known) :].to_numpy(zero_copy_only=False)
        new_ids = pa.array(map(self._packed_ids, new_words), known_ids.type)
        self._known, self._known_ids = numbered.dictionary, pa.concat_arrays(
            [known_ids, new_ids]
        )
        return self._known_ids.take(numbered.indices[len(known) :])

    def _packed_ids(self, word: str) -> bytes:
        # Small ASCII letters leave nothing to normalise or to split, and go straight to the model.
        if word.isascii() and word.isalpha():
            return array(
                "I", [token.id for token in self._model.tokenize(word)]
            ).tobytes()
        return array("I", self._ids(word)).tobytes()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
