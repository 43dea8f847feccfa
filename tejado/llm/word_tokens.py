"""Token ids of whole texts, encoding each distinct word once.

The tokenizer lower-cases, drops white space and never joins what white space
separates, so a text's ids are the ids of its words in order. Texts are split
at spaces and line breaks, and between an ASCII letter or digit and an ASCII
sign, where its split pattern always cuts too. Arrow codes the words of a batch
and the tokenizer sees only words that are not yet in the store. Python's
``encode`` of the whole text gives the same ids (see the tests).
"""

from __future__ import annotations

import os
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words kept by one worker; beyond it the store starts anew. It changes speed, never ids.
STORE_WORDS = 600_000
#: Words given to the tokenizer at once, which bounds the memory of its results.
ENCODE_AT_ONCE = 20_000
#: Bytes of text handled at once (a longer text is handled alone).
SLICE_BYTES = 4_000_000


#: The character that stands for each byte in a byte-level vocabulary: printable Latin-1 ones for
#: themselves, the others, in order, from U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(zip(_PRINTABLE, _PRINTABLE)) | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def joined(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``at`` of ``values`` one after another, and the end of each with a leading 0."""
    lengths = lengths[at]
    ends = np.zeros(len(at) + 1, np.int32)  # a slice has fewer than 2^31 values
    np.cumsum(lengths, out=ends[1:])
    return values[np.repeat(starts[at] - ends[:-1], lengths) + np.arange(ends[-1], dtype=np.int32)], ends


class WordTokens:
    """Encodes Arrow arrays of texts to one flat array of ids and the offsets of each text.

    As a context manager it forgets the words at the end and keeps the tokenizer.
    """

    _shared: dict[str, WordTokens] = {}
    store_words = STORE_WORDS

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.clear()

    @classmethod
    def of(cls, path: str) -> WordTokens:
        """The encoder of this Python worker, kept across tasks."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def __enter__(self) -> WordTokens:
        return self

    def __exit__(self, *error) -> None:
        self.clear()

    def clear(self) -> None:
        """Forget the words. An idle worker would hold them beside those of the steps that follow."""
        self.known: dict[str, int] = {}
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _places(self, words: list[str]) -> np.ndarray:
        """Place of each word in the store; unknown words are encoded and added first."""
        if len(self.known) > self.store_words:
            self.clear()
        known = self.known
        new = list(dict.fromkeys(w for w in words if w not in known))
        lengths, flat = [self.lengths], [self.ids]
        for some in self._groups(new):
            count, ids = self._encode_words(some)
            lengths.append(np.array(count, np.int32))
            flat.append(np.array(ids, np.int32))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.lengths, self.ids = np.concatenate(lengths), np.concatenate(flat)
            self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        return np.fromiter(map(known.__getitem__, words), np.int32, len(words))

    def _groups(self, words: list[str]):
        """The words in groups that are encoded at once."""
        return (words[i:i + ENCODE_AT_ONCE] for i in range(0, len(words), ENCODE_AT_ONCE))

    def _encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Number of ids of each word, and the ids in order.

        A word of lower-case letters in composed form passes the tokenizer's
        normaliser and split pattern unchanged, so it goes to the model directly.
        """
        tokenize, counts, ids = self.tokenizer.model.tokenize, [0] * len(words), []
        plain = [w.isalpha() and w.islower() and (w.isascii() or is_normalized("NFC", w)) for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        for i, w in enumerate(words):
            if plain[i]:
                if not w.isascii():
                    w = w.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                found = [t.id for t in tokenize(w)]
            else:
                found = next(rest).ids
            counts[i] = len(found)
            ids += found
        return counts, ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text ``i`` has ids[offsets[i]:offsets[i + 1]]; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        texts = pc.replace_substring_regex(texts, r"([a-zA-Z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
        # Only after a step that makes a new array: on a slice, ascii_lower gives wrong offsets.
        texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        at = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ids, ends = joined(self.starts, self.lengths, self.ids, at)
        bounds = words.offsets.to_numpy().astype(np.int64)
        return ids, ends[bounds - bounds[0]].astype(np.int64)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES):
    """Parts of a batch with about ``size`` bytes of text each, at least one row.

    Arrow keeps freed memory for later use; it is given back after each part, as a
    worker lives on idle beside those of other steps.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop
