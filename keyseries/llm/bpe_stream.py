"""Byte-level BPE as a streaming transducer with bounded lookahead, and decoding as a byte-to-text state machine.

Merges have ranks, and lower ranks go first. What follows a position can change the tokens before it only through a
chain of merges: a merge is prevented because its right part was taken by a merge of lower rank, which itself
was free only because another one of still lower rank took its right part, and so on. Ranks fall along the chain,
so it ends. The longest one, in bytes, is the lookahead that suffices for every text. A token that ends at least
that far before the end of the buffer is stable: it is emitted and its bytes are dropped. Memory is bounded by the
lookahead and the chunk size, however long a run without blanks is.

A null or empty text gives no tokens. Special tokens that appear in a text are read as such, as the library does by
default, and decode to their own strings. Any text decodes to itself.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from keyseries.llm.corpus import map_rows, read_corpus
from keyseries.llm.token_counts import Agreement, byte_symbols, read_definition

#: How a text is cut before merging: contractions, then letters, digits or other signs with one blank before, then blanks.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_BYTES = 4096
#: The ids of pieces of up to so many bytes are remembered, for so many pieces.
SHORT_BYTES, CACHED_PIECES = 48, 400_000
#: The longest token is looked up by so many first bytes, which spares trying lengths that no token has.
HEAD = 4


class Transducer:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        code = {c: b for b, c in enumerate(byte_symbols())}
        self.bytes_of = {i: bytes(code[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        merges = [tuple(bytes(code[c] for c in part) for part in m) for m in spec["model"]["merges"]]
        self.agree = Agreement({m: i for i, m in enumerate(merges)})
        # A token whose parts never meet, because earlier merges take them apart, occurs in no text.
        self.code_of = {b: i.to_bytes(4, "little") for i, b in self.bytes_of.items()
                        if b not in self.agree.made or self.agree.undone(*(m := self.agree.made[b]), self.agree.ranks[m])}
        self.longest: dict[bytes, int] = {}
        for token in self.code_of:
            self.longest[token[:HEAD]] = max(len(token), self.longest.get(token[:HEAD], 0))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.marks = re.compile("(" + ("|".join(map(re.escape, self.special)) or r"(?!)") + ")")
        self.pieces = regex.compile(PIECES)
        self.lookahead = self.sufficient_lookahead(merges)
        self.known = EncodedPieces(self)

    @staticmethod
    def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
        """Bytes after a position that decide everything before it.

        ``reach[t]`` is the longest chain that starts with a merge whose left part is t, among the ranks seen so far.
        A merge (u, v) depends on v and on what could have taken v, or a right part that v is built from.
        """
        made = {u + v: v for u, v in reversed(merges)}
        reach: dict[bytes, int] = {}
        for u, v in merges:
            part, beyond = v, 0
            while part:
                beyond = max(beyond, reach.get(part, 0))
                part = made.get(part, b"")
            reach[u] = max(reach.get(u, 0), len(v) + beyond)
        return max(reach.values(), default=0)

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a byte string as the merges leave them.

        They are the only cut in which all neighbours agree. It is found from the left with the longest token that
        agrees with the one before. Where none does, the last token is given up for a shorter one; no position is
        given up twice, so the work grows with the length only.
        """
        tokens, agree, longest, end = self.code_of, self.agree, self.longest, len(data)
        if data in tokens:
            return [data]
        out, last, at, dead = [], b"", 0, set()
        size = min(longest.get(data[:HEAD], HEAD - 1), end)
        while at < end:
            while size:
                token = data[at:at + size]
                if token in tokens and (not last or agree[last, token]) and at + size not in dead:
                    break
                size -= 1
            if size:
                out.append(token)
                last, at = token, at + size
                size = min(longest.get(data[at:at + HEAD], HEAD - 1), end - at)
            else:
                dead.add(at)
                size = len(out.pop()) - 1
                last, at = out[-1] if out else b"", at - size - 1
        return out

    def stream(self, data: Iterable[bytes]) -> Iterator[bytes]:
        """Tokens of a byte stream, each as soon as it is stable."""
        buffer = b""
        for more in data:
            buffer += more
            if len(buffer) < self.lookahead + CHUNK_BYTES:
                continue
            stable, done = len(buffer) - self.lookahead, 0
            for token in self.merge(buffer):
                if done + len(token) > stable:
                    break
                done += len(token)
                yield token
            buffer = buffer[done:]
        yield from self.merge(buffer)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers."""
        out = []
        for part in self.marks.split(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.known.__getitem__, self.pieces.findall(part)))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text of the ids, a few thousand tokens at a time.

        The decoder keeps the bytes of a character that is not complete yet; bytes that never become one are replaced.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), 4096):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids[start:start + 4096].tolist())))
        yield state.decode(b"", final=True)


class EncodedPieces(dict):
    """Ids of pieces as little-endian 32-bit integers; those of short pieces are remembered."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = self.transducer.stream(data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES))
        ids = b"".join(map(self.transducer.code_of.__getitem__, tokens))
        if len(data) <= SHORT_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def load_transducer(definition: str) -> Transducer:
    """The transducer of a vocabulary, kept with its piece cache for the next task of the same Python worker."""
    return Transducer(definition)


def encode_documents(documents: DataFrame, definition: str, with_ids: bool = True) -> DataFrame:
    """Per row: doc_id, n_tokens, digests of the ids and of the decoded text, and the ids themselves if wanted."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoder() -> Callable[[dict[str, list]], dict[str, list]]:
        transducer = load_transducer(shared.value)

        def step(rows: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {"doc_id": rows["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "ids": []}
            for text in rows["text"]:
                ids, decoded = transducer.encode(text or ""), hashlib.sha256()
                for piece in transducer.decode(ids):
                    decoded.update(piece.encode())
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                out["decoded_sha256"].append(decoded.hexdigest())
                out["ids"].append(ids.astype(np.int32) if with_ids else None)
            return out

        return step

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_rows(documents.select("doc_id", "text"), encoder, schema)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded text."""
    return encode_documents(read_corpus(spark, folder), read_definition("byte_bpe_50k.json"), with_ids=False)
