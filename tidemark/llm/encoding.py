"""Encode whole texts with a tokenizer file, one word at a time.

Both supported vocabularies never merge across a word start, so a text's ids
are the ids of its space-separated pieces in a row.  Natural text repeats its
words, so Arrow finds the distinct ones in a few megabytes of text, the
``tokenizers`` library encodes those that this worker has not met yet, and
Arrow puts the ids back in the texts' order.  The result equals encoding the
whole text.  A text that names a special token is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Stored pieces per worker; the older half goes when the store is full.  Longer pieces are not stored.
MAX_PIECES = 100_000
MAX_PIECE_BYTES = 64

# Bytes of text that are encoded together.  With the stored pieces they decide how much memory a
# worker needs; this much saves most of the encoding that larger stores and chunks would save.
CHUNK_BYTES = 4 << 20

# A space followed by a non-space starts a new piece.  Runs of white space stay
# with the piece before them, because the tokenizers may merge such runs.
_NO_START = r"^(?:$|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _lists(found: list[list[int]]) -> pa.ListArray:
    """Lists of ids as one Arrow array."""
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(found), np.uint32, ends[-1])))


class TextEncoder:
    """Turns texts into packed token ids.

    A special token's name inside a text gives that token, as the library does by
    default; with ``special_names_are_text`` it is ordinary text.
    """

    def __init__(self, path: str, special_names_are_text: bool = False):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_names_are_text
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(names)
        self.model = self.tokenizer.model
        # How the model is given the space before a word, and each Latin letter inside one.
        self.shown = {ord(" "): self._shown(" a")[0][:-1]}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            shown = self._shown(f"a{letter}a")
            if len(shown) == 1:
                self.shown[ord(letter)] = shown[0][1:-1]
        letters = "".join(map(chr, self.shown)).strip()
        self.word = f"^ ?[{letters}]+$"
        # A word, marks after it, and perhaps a word that follows without a space.  The
        # apostrophe is left out, because "'s" and the like are units of their own.
        self.plain = rf"^(?P<word>[{letters}]+)(?P<marks>[!-&(-/:-@\[-`{{-~]*\n?)(?P<joined>[{letters}]*)$"
        self.pieces = pa.array([], pa.string())
        self.ids = _lists([])

    def _shown(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of any texts."""
        return _lists([x.ids for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of words, each with or without a space before it; they need no normalising or splitting."""
        text = "\n".join(words.to_pylist())
        if text.isascii():
            text = text.replace(" ", self.shown[ord(" ")])
            text = text.lower() if self.shown[ord("A")] == "a" else text
        else:
            text = text.translate(self.shown)
        return _lists([[token.id for token in self.model.tokenize(word)] for word in text.split("\n")] if len(words) else [])

    def _stored(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of distinct short texts, each encoded on its own."""
        at = pc.fill_null(pc.index_in(pieces, self.pieces), -1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        missing = pieces.take(pa.array(new))
        is_word = pc.match_substring_regex(missing, self.word).to_numpy(zero_copy_only=False)
        is_ascii = pc.string_is_ascii(missing).to_numpy(zero_copy_only=False)
        groups = [new[is_word & is_ascii], new[is_word & ~is_ascii], new[~is_word]]
        at[np.concatenate(groups)] = np.arange(len(self.pieces), len(self.pieces) + len(new))
        english, latin, others = (pieces.take(pa.array(x)) for x in groups)
        known = pa.concat_arrays([self.pieces, english, latin, others])
        ids = pa.concat_arrays([self.ids, self._encode_words(english), self._encode_words(latin), self._encode(others)])
        wanted = ids.take(pa.array(at))
        short = pc.less_equal(pc.binary_length(known), MAX_PIECE_BYTES)
        self.pieces, self.ids = known.filter(short), ids.filter(short)
        if len(self.pieces) > MAX_PIECES:
            newer = pa.array(np.arange(len(self.pieces) // 2, len(self.pieces)))
            self.pieces, self.ids = self.pieces.take(newer), self.ids.take(newer)
        return wanted

    def _after_space(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of distinct pieces that follow a space: of their words and marks, side by side."""
        parts = pc.extract_regex(pieces, self.plain)
        word, marks, joined = (pc.struct_field(parts, name) for name in ("word", "marks", "joined"))
        units = pa.concat_arrays([
            pc.binary_join_element_wise("", pc.coalesce(word, pieces), " "), pc.fill_null(marks, ""), pc.fill_null(joined, "")])
        units = units.dictionary_encode()
        side_by_side = units.indices.to_numpy().reshape(3, -1).T.ravel()
        ids = self._stored(units.dictionary).take(pa.array(side_by_side))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.arange(0, len(ids) + 1, 3))), ids.flatten())

    def _encode_chunk(self, texts: pa.StringArray) -> Iterator[bytes]:
        split = pc.split_pattern(texts, " ")
        pieces, ends = split.flatten(), split.offsets.to_numpy()
        first = ends[:-1]
        stays = pc.match_substring_regex(pieces, _NO_START).to_numpy(zero_copy_only=False).copy()
        if self.special:
            named = pc.match_substring_regex(texts, self.special, ignore_case=True).to_numpy(zero_copy_only=False)
            stays |= np.repeat(named, np.diff(ends))
        stays[first] = False
        if stays.any():
            starts = np.flatnonzero(~stays)
            pieces = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(pieces)), pa.int32()), pieces), " ")
            first = np.searchsorted(starts, first)
        follows = np.ones(len(pieces), bool)
        follows[first] = False
        distinct = pieces.filter(pa.array(follows)).dictionary_encode()
        ids = pa.concat_arrays([self._encode(pieces.take(pa.array(first))), self._after_space(distinct.dictionary)])
        order = np.empty(len(pieces), np.int64)
        order[first] = np.arange(len(first))
        order[follows] = len(first) + distinct.indices.to_numpy()
        ids = ids.take(pa.array(order))
        ends = ids.offsets.to_numpy()[np.append(first, len(pieces))].tolist()
        packed = ids.flatten().to_numpy()
        for start, end in zip(ends, ends[1:]):
            yield packed[start:end].tobytes()

    def encode_all(self, texts: pa.StringArray | list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; b"" for null."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        chunk = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_chunk(texts.slice(start, end - start))


@lru_cache(maxsize=2)
def encoder_of(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, kept with its pieces from task to task."""
    return TextEncoder(path)


def forget_encoders() -> None:
    """Give back the memory of this worker's encoders: Spark reuses workers for jobs that need none."""
    encoder_of.cache_clear()


def texts_of(column, step: int = 256) -> Iterator[list]:
    """The values of an Arrow column in short lists, so few are Python objects at once."""
    for start in range(0, len(column), step):
        yield column.slice(start, step).to_pylist()
