"""Token counts and alignments against the tokenizers' own libraries, one whole text at a time."""

import hashlib
import os
import re
import threading
from collections import Counter

import numpy as np
import pytest

from waymark.llm import alignment, tokens

# made up: blanks, markers of special tokens, other scripts, contractions and control characters
ODD = [None, "", " ", "a", "it's  two\n\nlines \n", "<|endoftext|> and <s> </s>", "naïve café ½ x²_y", "Привет, мир. Это текст о погоде. " * 9,
       "今天天气很好，我们去公园。明天也去！好吗？" * 9, "mark ▁ inside", "tab\tand\x00null\r\n", "=" * 500, " odd spaces  ", "🙂 ok 🙂🙂", "a" * 3000,
       "word " * 900, "one two"]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(80).collect()]
    return rows + [(9000 + k, t) for k, t in enumerate(ODD)] + [(9016, "one two")]


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), folder


def test_counts_and_slices(spark, docs, libraries, monkeypatch):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (1_000_000, 40):
        monkeypatch.setattr(tokens, "SLICE_CHARS", size)
        monkeypatch.setattr(tokens, "BATCH_CHARS", size)
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
            path = f"{libraries[2]}/{name}"
            library = tokens._Library(path)
            want = Counter((i, len((t or "").encode()), len(library.batch([t or ""])[0])) for i, t in docs)
            assert Counter(map(tuple, tokens.count_tokens(table, path).collect())) == want
    assert tokens.count_tokens(table.limit(0), path).count() == 0


def test_encoding_starts_no_threads(docs, libraries, monkeypatch):
    encoder = tokens.encoder(f"{libraries[2]}/byte_bpe_50k.json")
    want = [libraries[0].encode(t or "", add_special_tokens=False).ids for _, t in docs]
    start, started = threading.Thread.start, []
    monkeypatch.setattr(threading.Thread, "start", lambda thread: started.append(thread) or start(thread))
    assert [encoder.ids(t or "") for _, t in docs] == want and encoder.batch([t or "" for _, t in docs]) == want
    assert not started


def test_alignment(spark, docs, libraries, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 20_000)
    monkeypatch.setattr(alignment, "LARGE", 6)
    a, b, folder = libraries
    a.encode_special_tokens = True
    table = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    table |= {chr(256 + k): c for k, c in enumerate(c for c in range(256) if chr(c) not in table)}
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    links, rows, pairs = {}, {}, Counter()
    for n, (i, t) in enumerate(docs):
        groups = []
        if t:
            x, y = a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)
            p, q = [bytes(table[c] for c in a.id_to_token(k)) for k in x], [piece(b.id_to_piece(k)) for k in y]
            if b"".join(p) == b"".join(q) == (" " + t).encode():
                ends = [np.cumsum([len(k) for k in r]).tolist() for r in (p, q)]
                start = (0, 0)
                for end in sorted({*ends[0]} & {*ends[1]}):
                    stop = tuple(e.index(end) + 1 for e in ends)
                    groups.append((x[start[0]:stop[0]], y[start[1]:stop[1]]))
                    start = stop
        links[n] = [(u, v) for g, h in groups for u in g for v in h]
        pairs.update(set(links[n]))
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        rows[n] = (i, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), text)
    most = {}
    for (u, _), count in pairs.items():
        most[u] = max(most.get(u, 0), count)
    want = Counter((*rows[n][:4], len(links[n]), sum(pairs[k] == most[k[0]] for k in links[n]), sum(pairs[k] for k in links[n]),
                    rows[n][4] and hashlib.sha256(rows[n][4].encode()).hexdigest()) for n in rows)
    given = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, block int")
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    got = Counter(map(tuple, alignment.alignment_counts(given, *paths).collect()))
    assert not sorted(got - want)[:3] + sorted(want - got)[:3]
    monkeypatch.setattr(tokens.slices, "__defaults__", (200, tokens.BEFORE_WORD))  # long texts over several blocks
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 500)
    got = Counter(map(tuple, alignment.alignment_counts(given, *paths).collect()))
    assert not sorted(got - want)[:3] + sorted(want - got)[:3]
    assert Counter((r[0], r[1]) for r in alignment.align(given, *paths, groups=True).select("doc_id", "groups").collect()) == \
        Counter((r[0], r[4]) for r in rows.values())
    assert alignment.alignment_counts(given.limit(0), *paths).count() == 0
