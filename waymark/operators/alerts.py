"""Alert cooldowns, severity grading, notification messages and daily counts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.timeparts import event_time
from waymark.operators.history import DEFAULT_SPLIT, HotKeySplit, estimated_bytes, find_hot_keys
from waymark.operators.server_rules import DETAIL_FIELDS, RULES
from waymark.session import shared_root


@dataclass(frozen=True)
class Cooldown:
    """Per (player, alert type) cooldown: while a cooldown is live, alerts
    below ``bypass_risk`` are dropped; each emitted alert replaces it."""
    bypass_risk: float = 90.0
    high_risk_ms: int = 60_000
    normal_ms: int = 300_000


COOLDOWN = Cooldown()


NO_EXPIRY = np.iinfo(np.int64).min      # entry state of a key with no live cooldown


def cooldown_fold(keys_user: np.ndarray, keys_type: np.ndarray, ts: np.ndarray, risk: np.ndarray,
                  state: dict, policy: Cooldown = COOLDOWN, chunk: np.ndarray | None = None,
                  entry: np.ndarray | None = None) -> np.ndarray:
    """Which of these alerts are emitted, given rows sorted by key, then time.

    Within one key the fold jumps from each emitted alert straight to the
    next one: the first alert at or after the live expiry, or the first
    high-risk alert, which always passes. The work therefore grows with the
    number of emitted alerts, not with a flood of suppressed ones. ``state``
    maps (user, type) to the live expiry in ms and is updated in place, so the
    fold continues across batches.

    With ``chunk`` the rows are time chunks of keys, sorted by key, chunk,
    then time; a chunk not yet in ``state`` starts from its ``entry`` expiry
    (``NO_EXPIRY`` for none), which ``chunk_entries`` computes."""
    n = len(ts)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    ts = np.asarray(ts, dtype=np.int64)
    risk = np.asarray(risk, dtype=np.float64)
    change = (keys_user[1:] != keys_user[:-1]) | (keys_type[1:] != keys_type[:-1])
    if chunk is not None:
        change |= chunk[1:] != chunk[:-1]
    bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [n]))
    high = np.flatnonzero(risk >= policy.bypass_risk)
    for a, b in zip(bounds[:-1], bounds[1:]):
        key = (keys_user[a], keys_type[a]) if chunk is None else (keys_user[a], keys_type[a], chunk[a])
        expiry = state.get(key)
        if expiry is None and entry is not None and entry[a] != NO_EXPIRY:
            expiry = int(entry[a])
        seg = ts[a:b]
        seg_high = high[np.searchsorted(high, a):np.searchsorted(high, b)]
        i = a
        while i < b:
            j = i if expiry is None else max(i, a + int(np.searchsorted(seg, expiry, side="left")))
            h = np.searchsorted(seg_high, i, side="left")
            if h < len(seg_high):
                j = min(j, int(seg_high[h]))
            if j >= b:
                break
            keep[j] = True
            expiry = int(ts[j]) + (policy.high_risk_ms if risk[j] >= policy.bypass_risk else policy.normal_ms)
            i = j + 1
        if expiry is not None:
            state[key] = expiry
    return keep


def chain_ends(ts: np.ndarray, risk: np.ndarray, policy: Cooldown = COOLDOWN) -> tuple[np.ndarray, np.ndarray]:
    """For one key's alerts sorted by time: the expiry left at the end of the
    run if each alert is emitted, and the index of the first high-risk alert
    (``len(ts)`` if none).

    Once alert i is emitted the rest of the run is fixed: the next emitted
    alert is the first later one at or after i's expiry, or the first later
    high-risk alert. These links point forward, so following them from every
    alert at once (pointer doubling, about log2(n) vectorised steps) gives
    each alert's final expiry without a sequential pass."""
    n = len(ts)
    ts = np.asarray(ts, dtype=np.int64)
    high = np.asarray(risk, dtype=np.float64) >= policy.bypass_risk
    expiry = ts + np.where(high, policy.high_risk_ms, policy.normal_ms)
    high_idx = np.flatnonzero(high)
    idx = np.arange(n)
    next_high = np.append(high_idx, n)[np.searchsorted(high_idx, idx, side="right")]
    link = np.minimum(np.searchsorted(ts, expiry, side="left"), next_high)
    end = np.where(link >= n, idx, link)
    while True:
        nxt = end[end]
        if np.array_equal(nxt, end):
            break
        end = nxt
    first_high = int(high_idx[0]) if len(high_idx) else n
    return expiry[end], first_high


def _ordered_fold(alerts: DataFrame, policy: Cooldown, by_chunk: bool) -> DataFrame:
    """The fold over hash-partitioned, sorted partitions, streamed in Arrow
    batches with one carried expiry."""
    keys = ["user_id", "alert_type"] + (["_chunk"] if by_chunk else [])
    ordered = alerts.repartition(*keys).sortWithinPartitions(*keys, "timestamp", "seq")
    schema = ordered.schema

    def fold(batches):
        state: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            extra = {"chunk": pdf["_chunk"].to_numpy(), "entry": pdf["_entry"].to_numpy()} if by_chunk else {}
            keep = cooldown_fold(pdf["user_id"].to_numpy(), pdf["alert_type"].to_numpy(),
                                 pdf["timestamp"].to_numpy(), pdf["risk_score"].to_numpy(), state, policy,
                                 **extra)
            # Only the current key's expiry can matter for later rows.
            last_key = tuple(pdf[k].iat[-1] for k in keys)
            state = {last_key: state[last_key]} if last_key in state else {}
            yield pdf[keep]

    return ordered.mapInPandas(fold, schema)


# Chunks of a hot key are at least this many of the longest cooldown long, so
# the per-chunk summary (the alerts in a chunk's first cooldown) is a small
# share of the chunk.
MIN_CHUNK_COOLDOWNS = 12
# Chunk entry tables up to this many rows are broadcast to the chunk fold.
MAX_BROADCAST_CHUNKS = 2_000_000


def chunk_entries(hot: DataFrame, policy: Cooldown = COOLDOWN) -> DataFrame:
    """The live expiry at the start of every time chunk of the hot keys in
    ``hot`` (rows carry ``_chunk`` and ``_chunk_ms``).

    Each chunk is summarised on its own, in parallel: only an alert in the
    chunk's first cooldown (or its first high-risk alert) can be the chunk's
    first emitted alert, and the chunk's outgoing expiry depends only on
    which one it is (``chain_ends``). A fold per key then walks those small
    summaries chunk by chunk, streaming sorted partitions."""
    longest = max(policy.normal_ms, policy.high_risk_ms)
    keys = ["user_id", "alert_type", "_chunk"]
    summary_schema = "user_id string, alert_type string, _chunk long, _k long, _ts long, _end long, _cap boolean"

    def summarise(pdf):
        pdf = pdf.sort_values(["timestamp", "seq"], kind="stable")
        ts = pdf["timestamp"].to_numpy(dtype=np.int64)
        end, first_high = chain_ends(ts, pdf["risk_score"].to_numpy(dtype=np.float64), policy)
        start = int(pdf["_chunk"].iat[0]) * int(pdf["_chunk_ms"].iat[0])
        last = min(int(np.searchsorted(ts, start + longest, side="left")), first_high, len(ts) - 1)
        k = np.arange(last + 1)
        return pd.DataFrame({"user_id": pdf["user_id"].iat[0], "alert_type": pdf["alert_type"].iat[0],
                             "_chunk": pdf["_chunk"].iat[0], "_k": k, "_ts": ts[: last + 1],
                             "_end": end[: last + 1], "_cap": k == first_high})

    summary = (hot.select(*keys, "_chunk_ms", "timestamp", "seq", "risk_score")
               .groupBy(*keys).applyInPandas(summarise, summary_schema))
    ordered = (summary.repartition("user_id", "alert_type")
               .sortWithinPartitions("user_id", "alert_type", "_chunk", "_k"))

    def walk(batches):
        carry = None                          # rows of the last, possibly unfinished chunk
        state = {"key": None, "expiry": NO_EXPIRY}
        for pdf in batches:
            if pdf.empty:
                continue
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            last = (pdf["user_id"].iat[-1], pdf["alert_type"].iat[-1], pdf["_chunk"].iat[-1])
            tail = ((pdf["user_id"] == last[0]) & (pdf["alert_type"] == last[1])
                    & (pdf["_chunk"] == last[2])).to_numpy()
            cut = int(np.argmax(tail))
            carry = pdf.iloc[cut:]
            if cut:
                yield _walk_chunks(pdf.iloc[:cut], state)
        if carry is not None:
            yield _walk_chunks(carry, state)

    return ordered.mapInPandas(walk, "user_id string, alert_type string, _chunk long, _entry long")


def _walk_chunks(pdf: pd.DataFrame, state: dict) -> pd.DataFrame:
    """Entry expiries of the whole chunks in ``pdf`` (summary rows in key,
    chunk, candidate order); ``state`` carries the key and expiry across calls."""
    users, types, chunks = (pdf[c].to_numpy() for c in ("user_id", "alert_type", "_chunk"))
    ts, end, cap = pdf["_ts"].to_numpy(), pdf["_end"].to_numpy(), pdf["_cap"].to_numpy()
    change = (users[1:] != users[:-1]) | (types[1:] != types[:-1]) | (chunks[1:] != chunks[:-1])
    bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [len(pdf)]))
    entries = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        key = (users[a], types[a])
        if key != state["key"]:
            state["key"], state["expiry"] = key, NO_EXPIRY
        expiry = state["expiry"]
        entries.append(expiry)
        j = a + int(np.searchsorted(ts[a:b], expiry, side="left"))
        if j >= b and cap[b - 1]:
            j = b - 1                            # the chunk's first high-risk alert always passes
        if j < b:
            state["expiry"] = int(end[j])
    starts = bounds[:-1]
    return pd.DataFrame({"user_id": users[starts], "alert_type": types[starts], "_chunk": chunks[starts],
                         "_entry": np.asarray(entries, dtype=np.int64)})


def throttle_alerts(alerts: DataFrame, policy: Cooldown = COOLDOWN,
                    split: HotKeySplit = DEFAULT_SPLIT, min_chunk_ms: int | None = None) -> DataFrame:
    """Emitted alerts after per (user_id, alert_type) cooldowns.

    The cooldown depends on the last *emitted* alert, so it is an ordered
    fold. Rows are hash-partitioned by key and sorted within partitions by
    key, time and seq (an external sort that spills as needed); the fold
    then streams through each partition in Arrow batches, carrying one expiry
    per key. No group is ever materialised in memory.

    A hot key (see ``find_hot_keys``) is cut into time chunks folded by
    separate tasks, each starting from the exact expiry the preceding chunks
    leave, which ``chunk_entries`` derives from small per-chunk summaries.
    Chunks are never shorter than the longest cooldown (``min_chunk_ms``,
    by default ``MIN_CHUNK_COOLDOWNS`` cooldowns)."""
    keys = ["user_id", "alert_type"]
    longest = max(policy.normal_ms, policy.high_risk_ms)
    min_chunk_ms = max(longest, MIN_CHUNK_COOLDOWNS * longest if min_chunk_ms is None else min_chunk_ms)
    if not split.enabled or estimated_bytes(alerts) < split.min_input_bytes:
        return _ordered_fold(alerts, policy, by_chunk=False)
    # The key search and both paths read the alerts; store them once in the
    # shared checkpoint folder rather than recompute the rules three times.
    shared_root(alerts.sparkSession)
    alerts = alerts.checkpoint()
    hot = find_hot_keys(alerts, keys, "timestamp", replace(split, min_input_bytes=0), min_chunk_ms,
                        skip_null_times=True)
    if hot is None:
        return _ordered_fold(alerts, policy, by_chunk=False)
    # At most max_hot_keys rows, built on the driver from collected statistics.
    bound = sum(r["_chunks"] for r in hot.select("_chunks").collect())
    cols = alerts.columns
    hot = F.broadcast(hot)
    cold = _ordered_fold(alerts.join(hot, on=keys, how="left_anti"), policy, by_chunk=False)
    rows = (alerts.join(hot, on=keys)
            .withColumn("_chunk", F.floor(F.col("timestamp") / F.col("_chunk_ms")).cast("long")))
    entries = chunk_entries(rows, policy)
    if bound <= MAX_BROADCAST_CHUNKS:
        entries = F.broadcast(entries)
    chunked = rows.join(entries, on=keys + ["_chunk"]).select(*cols, "_chunk", "_entry")
    warm = _ordered_fold(chunked, policy, by_chunk=True).drop("_chunk", "_entry")
    return cold.unionByName(warm)


def severity(risk: Column | str = "risk_score") -> Column:
    """HIGH at risk >= 80, MEDIUM at >= 60, otherwise LOW."""
    r = F.col(risk) if isinstance(risk, str) else risk
    return F.when(r >= 80, "HIGH").when(r >= 60, "MEDIUM").otherwise("LOW")


def with_severity(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("severity", severity())


def message_json() -> Column:
    """Notification body: alert_type, user_id, risk_score, timestamp, the
    firing rule's own details, location [lat, lng] (or null) and severity."""
    location = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                      F.array("latitude", "longitude"))
    branches = None
    for name in RULES:
        details = F.struct(*[F.col(d) for d in DETAIL_FIELDS[name]])
        body = F.to_json(F.struct(
            F.col("alert_type"), F.col("user_id"), F.col("risk_score"), F.col("timestamp"),
            details.alias("details"), location.alias("location"), F.col("severity")),
            {"ignoreNullFields": "false"})
        cond = F.col("alert_type") == name
        branches = F.when(cond, body) if branches is None else branches.when(cond, body)
    return branches


def subject_line() -> Column:
    return F.format_string("Fraud Alert: %s (Score: %s)", F.col("alert_type"),
                           F.col("risk_score").cast("string"))


def alert_messages(graded: DataFrame) -> DataFrame:
    """Subject and JSON body per emitted, graded alert (alert rows must carry
    the detail columns of ``detect_fraud_alerts``)."""
    return graded.select("seq", "alert_type", "severity", subject_line().alias("subject"),
                         message_json().alias("message"))


def alert_counts_by_type(emitted: DataFrame) -> DataFrame:
    """Emitted alerts per UTC day and type with distinct players and risk."""
    day = F.date_format(event_time("timestamp"), "yyyy-MM-dd")
    return (emitted.groupBy(day.alias("date"), "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.when(F.col("risk_score") >= 90, 1)).alias("high_risk_alerts"),
        F.max("risk_score").alias("max_risk_score"),
        F.avg("risk_score").alias("avg_risk_score")))


__all__ = ["Cooldown", "COOLDOWN", "NO_EXPIRY", "cooldown_fold", "chain_ends", "chunk_entries", "throttle_alerts", "severity", "with_severity",
           "alert_messages", "alert_counts_by_type"]
