"""Byte-pair encoding and decoding of whole texts with reuse of repeated chunks.

Texts are cut where a rolling hash of the last bytes says so, hence copies of a passage
are cut alike in every document.  A chunk is encoded the first time a worker meets it and
looked up afterwards.  Encoding chunks apart is wrong around their joins, so every join is
encoded anew over a stretch that begins and ends where the encoder always starts a new word.
The stretch grows until the chunks agree with it, at most to the ends of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearth.llm.text_arrays import pieces, utf8_bytes

#: The split of text into words that the vocabulary was made with.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: One cut in so many bytes on average, and how many bytes decide on a cut.
CHUNK_BYTES, WINDOW = 1024, 16

#: Bytes of text whose encoded chunks a worker keeps; then it starts anew.
KEPT_BYTES = 16 << 20

#: Where a word always begins: at a space before anything but white space, and at a comma or full stop after a Chinese character.
#: In bytes; leaves out the first bytes that white space beyond ASCII shares, and blocks that hold signs beside letters.
_BREAK = re.compile(rb" (?=[!-~\xc3-\xe0\xe4-\xf4])|(?<=[\xe5-\xe8][\x80-\xbf][\x80-\xbf])(?=\xe3\x80[\x81\x82]|\xef\xbc[\x81\x8c\x9f])")

_MIX = np.random.default_rng(7).integers(1, 1 << 32, 256, dtype=np.uint32)
_EVERY = np.ones(256, bool)


class ChunkCodec:
    """Encodes and decodes with one byte-level vocabulary file and keeps what it has encoded."""

    def __init__(self, vocabulary_path: str, chunk_bytes: int = CHUNK_BYTES):
        import tiktoken

        with open(vocabulary_path, encoding="utf-8") as f:
            spec = json.load(f)
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("chunks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._specials = set(special)
        self.token_bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((k.encode(), i) for k, i in special.items())]:
            self.token_bytes[i] = token
        self._chunk_bytes = chunk_bytes
        self._kept: dict[bytes, array] = {}
        self._size = 0

    def plain(self, text: str) -> list[int]:
        """The ids of a text encoded in one go."""
        return self._encoding.encode(text, allowed_special=self._specials)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _chunk(self, text: bytes) -> array:
        ids = self._kept.get(text)
        if ids is None:
            ids = array("i", self.plain(text.decode()))
            if self._size > KEPT_BYTES:
                self._kept.clear()
                self._size = 0
            self._kept[text] = ids
            self._size += len(text)
        return ids

    def encode(self, text: bytes, cuts: list[int]) -> array:
        """The ids of a whole UTF-8 text, cut into chunks at the given bytes."""
        if not cuts:
            return self._chunk(text)
        out = array("i")
        done = 0  # what lies before it is encoded for good
        edges = [0, *cuts, len(text)]
        for i, cut in enumerate(cuts, 1):
            if cut < done:
                continue
            begin = _word_break(text, edges[i - 1], cut, last=True)
            if begin is None or begin < done:
                begin = done
            end = None
            for j in range(i, len(edges) - 1):
                end = _word_break(text, edges[j], edges[j + 1], last=False)
                if end is not None:
                    break
            end = len(text) if end is None else end
            out += self._between(text, edges[i - 1], cut, done, begin)
            out.extend(self.plain(text[begin:end].decode()))
            done = end
        last = max(e for e in edges[:-1] if e <= done)
        return out + self._between(text, last, len(text), done, len(text))

    def _between(self, text: bytes, start: int, end: int, begin: int, stop: int) -> array:
        """The ids from ``begin`` to ``stop``, both word breaks or ends, of the chunk from ``start`` to ``end``."""
        if begin >= stop:
            return array("i")
        if begin < start:  # a stretch with no break in an earlier chunk
            return array("i", self.plain(text[begin:stop].decode()))
        ids = self._chunk(text[start:end])
        low = self._count(ids, begin - start)
        high = len(ids) - self._count(ids[::-1], end - stop)
        return ids[low:high]

    def _count(self, ids: array, size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        n = 0
        while size > 0:
            size -= len(self.token_bytes[ids[n]])
            n += 1
        return n


def _word_break(text: bytes, start: int, end: int, last: bool) -> int | None:
    """The first or last place inside a range where the encoder starts a new word, whatever stands around it."""
    for low in (max(start + 1, end - 64), start + 1) if last else (start + 1,):  # the last one is mostly near the end
        found = None
        for found in _BREAK.finditer(text, low, end):
            if not last:
                break
        if found:
            return found.start()
    return None


def cut_points(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> list[list[int]]:
    """Where to cut each text, in bytes from its beginning: at a character whose preceding bytes hash to a cut."""
    found = []
    for lo, hi in pieces(data, offsets, _EVERY):
        h = _MIX[data[max(0, lo - WINDOW):hi]]
        span = 1
        while span < WINDOW:  # sums over 2, 4, 8, 16 bytes
            h[span:] = h[span:] + h[:-span] * np.uint32(pow(2654435761, span, 1 << 32))
            span *= 2
        h = h[lo - max(0, lo - WINDOW):]
        found.append(np.flatnonzero((h ^ (h >> np.uint32(15))) % np.uint32(chunk_bytes) == 0) + lo + 1)
    at = np.concatenate(found) if found else np.zeros(0, np.int64)
    at = at[at < len(data)]
    at = at[(data[at] & 0xC0) != 0x80]
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at - offsets[row]
    keep = inside >= WINDOW
    keep[1:] &= (np.diff(at) >= WINDOW) | (np.diff(row) > 0)
    bounds = np.searchsorted(row[keep], np.arange(len(offsets)))
    inside = inside[keep].tolist()
    return [inside[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=2)
def shared_codec(path: str, chunk_bytes: int = CHUNK_BYTES) -> ChunkCodec:
    """The codec that all tasks of a worker share."""
    return ChunkCodec(path, chunk_bytes)


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     chunk_bytes: int = CHUNK_BYTES, keep: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and what ``keep`` names.

    ``ids`` (array of int) and ``decoded`` (string) are the token ids and the text decoded from
    them; the digests are of the ids in decimal, joined by commas, and of the decoded text.
    Null and empty texts have no tokens.  Repeated rows are encoded each; other columns are left out, so their names cannot clash.
    The vocabulary is a byte-level BPE file that all workers can open; by default the 50k one in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kinds = {"ids": ("array<int>", pa.list_(pa.int32())), "decoded": ("string", pa.string())}
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(path, chunk_bytes)
        decimal = [str(i).encode() for i in range(len(codec.token_bytes))]
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            cuts, raw, edges = cut_points(data, offsets, chunk_bytes), memoryview(data), offsets.tolist()
            out: dict[str, list] = {k: [] for k in ("n", "ids_sha256", "decoded_sha256", *keep)}
            for i, cut in enumerate(cuts):
                ids = codec.encode(bytes(raw[edges[i]:edges[i + 1]]), cut)
                text = codec.decode(ids)
                out["n"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(text.encode()).hexdigest())
                if "ids" in keep:
                    out["ids"].append(np.frombuffer(ids, np.int32))
                if "decoded" in keep:
                    out["decoded"].append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out["n"], pa.int64()), pa.array(out["ids_sha256"], pa.string()), pa.array(out["decoded_sha256"], pa.string()),
                 *(pa.array(out[k], kinds[k][1]) for k in keep)],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *keep])

    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + "".join(f", {k} {kinds[k][0]}" for k in keep)
    return docs.select(id_col, text_col).mapInArrow(encode, schema)
