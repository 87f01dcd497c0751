"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from premium_ledger.llm.arrays import blocks, to_utf8_buffer
from premium_ledger.llm.frames import cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BYTES = 4 << 20
REMEMBERED_BYTES = 64 << 20

LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
# Bytes that are never the last UTF-8 byte of a control or whitespace character.
VISIBLE_LAST_BYTES = sorted(
    set(range(0x21, 0xC0))
    - {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
DELIMITER_BYTES = b'\n!"#$%&()*,-.:;?'
PROBE_TEXT = "It's one of the  12,345 Tests:\n\n in the end, naïve or not.\nSee example.com\nnow . (a-b)\n"


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of word boundaries between byte pairs, indexed by ``[next_byte, prev_byte]``."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[0x20, VISIBLE_LAST_BYTES] = True
    is_boundary[np.ix_(list(DELIMITER_BYTES), list(ascii_letters.encode()))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        for prev_byte, next_byte in pairwise(token.content.encode()):
            is_boundary[next_byte, prev_byte] = False
    return is_boundary


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map the space character and each Latin letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letter_map = {
        letter: pieces[0]
        for letter in LATIN_LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    return letter_map | {" ": "".join(pre_tokenize(" "))}


class CachingEncoder:
    """Produces the same ids as the tokenizer several times faster by encoding each distinct word once.

    Most tokenizers never merge a word with the following space or punctuation. Texts are split at those
    boundaries, and previously seen words are looked up in a bounded cache. An uncached word of plain
    letters goes directly to the tokenizer's model. If these fast paths change the ids of a probe text,
    the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE

        char_map = _spellings(self._tokenizer)
        letters = "".join(char_map).replace(" ", "")
        self._spellings = str.maketrans(char_map)
        self._plain_word = re.compile(f" ?[{letters}]+")
        self._is_border = _build_word_boundary_table(self._tokenizer)
        self.takes_short_cuts = True
        self._forget()
        probe = f"{letters} {letters} {PROBE_TEXT}"
        self.takes_short_cuts = self.encode(pa.array([probe]))[0][
            :-1
        ].tolist() == self._text_ids(probe)
        self._forget()

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word: str) -> list[int]:
        if self.takes_short_cuts and self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._text_ids(word)

    def _forget(self) -> None:
        self._memory = self._encoded(pa.array([], pa.large_binary()))

    def _encoded(self, words: pa.Array) -> pa.Table:
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += self._word_ids(word.decode())
            offsets.append(len(ids))
        id_lists = pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, self.id_type)
        )
        return pa.table({"word": words, "ids": id_lists})

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any misses. ``words`` must be distinct."""
        if self._memory.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._memory["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._encoded(words.take(miss_indices))
        cached_ids = self._memory["ids"].filter(word_indices.is_valid())
        word_token_ids = pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks)
        if len(new_entries):
            self._memory = pa.concat_tables([self._memory, new_entries])
        return word_token_ids.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and each text's offset."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.takes_short_cuts:
            candidates = np.flatnonzero(data[1:] <= max(DELIMITER_BYTES))
            is_boundary[1:][candidates] = self._is_border[
                data[1:][candidates], data[candidates]
            ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        word_token_ids = self._recall(words.dictionary).take(words.indices)
        offsets = word_token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        ids = np.insert(word_token_ids.values.to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and offsets for each block of ``doc_id, text`` rows."""
        for batch in batches:
            for block in blocks(batch["text"], ENCODE_BYTES):
                yield batch["doc_id"][block], *self.encode(batch["text"][block])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _build_encoder(definition: str, end_id: int) -> CachingEncoder:
    # Disable tokenizer threading because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingEncoder(definition, end_id)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], CachingEncoder]:
    """Broadcast the vocabulary so that executors do not need a local copy of the file."""
    return cache_per_worker(
        spark, _build_encoder, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
    )


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of ``ids`` given by ``offsets`` as a binary value of little-endian uint32s."""
    buffers = [
        (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32),
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
