"""Token counts and token ids of whole texts with public tokenizers.

The encoder runs inside Arrow functions. Texts are encoded in batches of bounded size,
and a long text in parts cut at places where no token can span the cut, so memory
stays flat and the ids equal those of one call.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_CHARS = 1_000_000  # characters encoded at a time
BATCH_CHARS = 200_000  # texts that are encoded together, about

# Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Places that no token reaches over: before the single space in front of a word, in all vocabularies here;
# those with a split pattern also have none over a line's end or behind a sentence's mark.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= [^\W_])")
BEFORE_WORD = re.compile(r"(?<=\S)(?=[ \n][^\W_])|(?<=[\u3001\u3002\uff0c\uff01\uff1f])(?=[^\W_])")


def slices(text: str, size: int = SLICE_CHARS, places: re.Pattern = BEFORE_WORD) -> Iterator[str]:
    """Cut ``text`` at the first of ``places`` behind every ``size`` characters; without one it stays whole."""
    start = 0
    while len(text) - start > size and (cut := places.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class _Library:
    """Ids as the file's own library gives them, without special tokens added."""

    def __init__(self, path: str, plain: bool = False):
        self.pieces = path.endswith(".model")
        if self.pieces:
            import sentencepiece

            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.places = BEFORE_SPACE
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_file(path)
            self.model.no_truncation()
            self.model.no_padding()
            self.model.encode_special_tokens = plain
            self.places = BEFORE_WORD

    def slices(self, text: str) -> Iterator[str]:
        # the pieces' library marks a text's start like a space, so later parts come without theirs
        return (part[self.pieces and k > 0:] for k, part in enumerate(slices(text, SLICE_CHARS, self.places)))

    def batch(self, texts: list[str]) -> list[list[int]]:
        if self.pieces:
            return self.model.encode(texts, num_threads=1)
        return [e.ids for e in self.model.encode_batch(texts, add_special_tokens=False)]

    def ids(self, text: str) -> list[int]:
        return [i for part in self.slices(text) for i in self.batch([part])[0]]


class _Ranks(_Library):
    """The same ids from the vocabulary's byte ranks, about three times as fast.

    Texts with markers of special tokens, or with characters of newer scripts on
    which the libraries' Unicode tables might differ, go to the file's own library.
    """

    def __init__(self, path: str, ranks: str, plain: bool = False):
        import tiktoken

        super().__init__(path, plain)
        self.other = re.compile(r"[^\x00-\u2bff]" if plain else r"<\||[^\x00-\u2bff]")
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def batch(self, texts: list[str]) -> list[list[int]]:
        other = {k for k, text in enumerate(texts) if self.other.search(text)}
        # one by one: the batch call starts a thread, where the split pattern has to warm up again
        ids = [[] if k in other else self.ranks.encode_ordinary(text) for k, text in enumerate(texts)]
        if other:
            for k, own in zip(sorted(other), super().batch([texts[k] for k in sorted(other)])):
                ids[k] = own
        return ids


def encoder(path: str, plain: bool = False):
    """An object whose ``ids(text)`` gives the token ids of a whole text.

    ``slices(text)`` gives a long text's parts and ``batch(parts)`` the ids of each part.
    With ``plain``, strings of special tokens inside texts are ordinary text.

    ``path`` names a tokenizers ``.json`` or a sentencepiece ``.model`` file. If the
    same vocabulary lies beside it as byte ranks (``.tiktoken``), those are used.
    """
    ranks = path.removesuffix(".json") + ".tiktoken"
    return _Ranks(path, ranks, plain) if path.endswith(".json") and os.path.exists(ranks) else _Library(path, plain)


def token_bytes(tokens: _Library) -> list[bytes]:
    """The bytes that each id of an :func:`encoder` stands for."""
    if tokens.pieces:
        names = [tokens.model.id_to_piece(i) for i in range(tokens.model.get_piece_size())]
        return [bytes([int(n[3:5], 16)]) if tokens.model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
    # byte-level vocabularies write visible characters as themselves and other bytes, in order, from U+0100 on
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    table = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    names = [tokens.model.id_to_token(i) for i in range(tokens.model.get_vocab_size())]
    return [bytes(table[c] for c in n) if all(c in table for c in n) else n.encode() for n in names]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row; null and empty texts have 0 of both.

    Texts are encoded in batches of about equal size in characters, whatever their
    number, and long ones in slices that count together. Repeated rows are counted each.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            rows, parts, size = [], [], 0

            def count() -> None:
                np.add.at(counts, rows, [len(ids) for ids in tokens.batch(parts)])
                rows.clear()
                parts.clear()

            for row, value in enumerate(batch.column("text")):
                for part in tokens.slices(value.as_py() or ""):
                    rows.append(row)
                    parts.append(part)
                    size += len(part)
                    if size > BATCH_CHARS:
                        count()
                        size = 0
            if parts:
                count()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
