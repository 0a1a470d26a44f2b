"""Token ids of documents, made by a tokenizer file of the tokenizers library.

Each document's ids are a binary column of little-endian unsigned 32-bit
numbers, followed by an end id; 16 bits can be chosen for a vocabulary that
fits. A null text counts as empty.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import ascii_lowercase
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from huddle.llm.common import column_type
from huddle.llm.words import split_words, text_runs

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Words whose ids a task remembers: the first ones, which frequent words are
# among. After so many unknown words it starts anew, as texts may have changed.
KNOWN_WORDS = 400_000
LEARN_AGAIN = 3_000_000
# Texts encoded at once, in bytes: the more, the fewer words are looked up again.
RUN_BYTES = 4 << 20
MARKS = ".,;:!?%&$#*"


def tokenizer_path(folder: str | None = None) -> str:
    """The default tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _LetterForms(dict):
    """What a tokenizer's model sees of a letter, by code point; a line break if it isn't one piece."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text, steps = chr(code), self.tokenizer
        text = steps.normalizer.normalize_str(text) if steps.normalizer else text
        pieces = steps.pre_tokenizer.pre_tokenize_str(text) if steps.pre_tokenizer else [(text, None)]
        self[code] = form = pieces[0][0] if len(pieces) == 1 else "\n"
        return form


class TextIds:
    """Encodes whole texts.

    A tokenizer that drops white space encodes each word by itself, whatever
    stands around it, so each different word of a run of texts is encoded only
    once. Some also encode the marks behind a word apart, ignore case, or show
    their model each letter in a form of its own; such words of letters skip
    the tokenizer's other steps, which take most of its time.
    """

    def __init__(self, definition: str, width: int = 4):
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = width
        self.words: dict[str, bytes] = {}
        self.misses = 0
        one, marks = self.encode("one"), self.encode("?!")
        self.by_word = self.encode(" one \n\t two ") == one + self.encode("two")
        self.marks_apart = self.encode("one?!") == one + marks
        self.any_case = self.encode("ONE") == one
        self.forms = _LetterForms(self.tokenizer)
        self.by_letter = all(self.encode(text) == self.modelled(text) for text in (ascii_lowercase, "One", "été", "größe", "字"))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def modelled(self, text: str) -> bytes | None:
        """The ids of a word of letters; None if one of them needs the whole tokenizer."""
        form = text.translate(self.forms)
        return None if "\n" in form else b"".join([token.id.to_bytes(self.width, "little") for token in self.tokenizer.model.tokenize(form)])

    def known(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if self.misses >= LEARN_AGAIN:
                self.words.clear()
                self.misses = 0
            if self.by_letter and word.isalpha() and is_normalized("NFC", word):
                ids = self.modelled(word)
            ids = self.encode(word) if ids is None else ids
            self.misses += 1
            if len(self.words) < KNOWN_WORDS:
                self.words[word] = ids
        return ids

    def word(self, word: str) -> bytes:
        start = word.rstrip(MARKS) if self.marks_apart else word
        if len(start) < len(word) and start[-1:].isalpha():
            return self.known(start) + self.known(word[len(start):])
        return self.known(word)

    def texts(self, texts: pa.Array, end: bytes) -> pa.Array:
        """The ids of each text as bytes, followed by the end id."""
        if not self.by_word:
            return pa.array([self.encode(text or "") + end for text in texts.to_pylist()], pa.binary())
        words = split_words(texts, self.any_case)
        ids = pa.array([*map(self.word, words.different.to_pylist()), end], pa.binary())
        # The end id stands behind each text as one more word.
        codes = np.insert(words.codes, words.starts[1:], len(ids) - 1)
        taken = ids.take(pa.array(codes))
        offsets = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:][words.starts + np.arange(len(words.starts))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), taken.buffers()[2]])


@lru_cache(maxsize=1)
def text_ids(definition: str, width: int) -> TextIds:
    """The encoder that this process keeps for all its tasks."""
    return TextIds(definition, width)


def id_width(path: str) -> int:
    """Bytes that every id of a tokenizer file fits in: 2 or 4."""
    return 2 if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else 4


def tokenised(docs: DataFrame, path: str, end_id: int = END_ID, width: int = 4) -> DataFrame:
    """(doc_id, ids) of each document; the tokenizer file is read here and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches):
        encoder, end = text_ids(sent.value, width), end_id.to_bytes(width, "little")
        for batch in text_runs(batches, 1, RUN_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), encoder.texts(batch.column(1), end)], ["doc_id", "ids"])
        encoder.words.clear()  # the worker's next task may need its memory for something else

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {column_type(docs, 'doc_id')}, ids binary")
