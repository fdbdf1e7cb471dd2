"""Personal data: exact patterns for known kinds, and contexts learned from them for identifiers they miss.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and checked (seeds). Any other
run that looks like an identifier is a candidate: long numbers, and addresses in another spelling, like
``name (at) example org``. Both stand in contexts: the words before or after them, with the run's broad form,
which a number has in common with its international spelling. Contexts and instances form a graph; Spark scores it in turns: a context is
worth the mean of its instances, held down while it has few, and an instance the best of its contexts.
Candidates in contexts that reach the confidence are personal data of the kind that the context's seeds have.

Null texts count as empty and have no spans. Spans are counted in code points, the end exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.llm.scratch import Scratch

KINDS = ["email", "ip", "card", "phone"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The lookbehind changes no match; it keeps long runs of digits from being tried from every digit.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Runs that may identify someone: numbers of at least six digits, of which the first may stand in brackets.
CANDIDATE = re.compile(r"(?:\([0-9]{1,5}\)[\x20./-]{0,2})?[0-9](?:[().\x20/-]{0,2}[0-9]){5,}|\([0-9]{1,5}\)(?:[().\x20/-]{0,2}[0-9]){5,}")
#: What follows the name in an address that is not written as usual; a last label after a space has to be a common one.
HOST = r"[^\W_][\w-]{0,62}(?:(?:\.|\s?[(\[{]\s?(?:dot|\.)\s?[)\]}]\s?|\sdot\s)[^\W_][\w-]{0,62})*"
AT_HOST = re.compile(rf"(?:@|\s@\s|\s?[(\[{{<]\s?(?:at|@)\s?[)\]}}>]\s?){HOST}(?:\s(?:com|org|net|edu|gov|info)\b)?|\sat\s[^\W_][\w-]{{0,62}}(?:\sdot\s[^\W_][\w-]{{0,62}})+", re.I)
NAME = re.compile(r"[\w.%+-]{1,64}\Z")
BEFORE, AFTER = re.compile(r"(\S{1,40})\s*\Z"), re.compile(r"\s*(\S{1,40})")
EDGES = ".,;:!?()[]\"'#*$%&|<>"
SPAN = "struct<kind:string,start:int,end:int>"


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """Matches of ``EMAIL``, looked for only around each ``@``, so that long runs without one cost nothing."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        m = EMAIL.match(text, start) if start < at else None
        if m:
            spans.append(m.span())
            done = m.end()
        at = text.find("@", max(at + 1, done))
    return spans


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Checked matches of the four kinds, by kind and start."""
    out = [("email", *s) for s in email_spans(text)]
    if "." in text:
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def word(text: str) -> str:
    return re.sub(r"[0-9]", "9", text.lower().strip(EDGES))


def form(run: str) -> str:
    """``@`` for addresses, ``.`` for four numbers with points between them, ``9`` for up to 13 digits or a leading plus, else ``99``."""
    if any(c.isalpha() or c == "@" for c in run):
        return "@"
    if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", run):
        return "."
    return "9" if run[0] == "+" or sum(map(str.isdigit, run)) <= 13 else "99"


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs that may identify someone, by start and without overlaps."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    if "@" in text or "at" in text.lower():
        for m in AT_HOST.finditer(text):
            name = NAME.search(text, max(0, m.start() - 64), m.start())
            if name:
                spans.append((name.start(), m.end()))
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end))
    return out


def contexts(text: str, start: int, end: int) -> list[str]:
    """The run's form with the word before it, and with the word after it."""
    shape = form(text[start:end])
    before, after = BEFORE.search(text[max(0, start - 60):start]), AFTER.match(text, end)
    return [f"{side}{word(m[1])}{side}{shape}" for side, m in (("<", before), (">", after)) if m and word(m[1])]


def occurrences(text: str | None) -> dict:
    """``known`` spans, and ``found``: every seed and candidate with its contexts."""
    text = text or ""
    known = known_spans(text)
    taken = sorted((s, e) for _, s, e in known)
    found = [{"kind": k, "start": s, "end": e, "value": text[s:e], "contexts": contexts(text, s, e)} for k, s, e in known]
    at = 0
    for start, end in candidates(text):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            found.append({"kind": None, "start": start, "end": end, "value": text[start:end], "contexts": contexts(text, start, end)})
    return {"known": [{"kind": k, "start": s, "end": e} for k, s, e in known], "found": found}


def scanned(text: Column) -> Column:
    kind = f"struct<known:array<{SPAN}>,found:array<struct<kind:string,start:int,end:int,value:string,contexts:array<string>>>>"
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    form = pa.struct([("known", pa.list_(pa.struct(span))), ("found", pa.list_(pa.struct([*span, ("value", pa.string()), ("contexts", pa.list_(pa.string()))])))])
    return F.arrow_udf(lambda texts: pa.array([occurrences(t.as_py()) for t in texts], form), kind)(text)


def confident_contexts(found: DataFrame, scratch: Scratch, turns: int = 4, confidence: float = 0.8, doubt: float = 1.0) -> DataFrame:
    """``context`` and ``kind`` of the contexts that reach ``confidence``.

    ``found`` has a row for each occurrence (``kind``, null for candidates; ``value``; ``context``). ``doubt`` counts as so
    many instances that are none, so that contexts with few instances stay low. A candidate in a confident context takes
    its kind, and from the next turn on gives it to the other contexts in which it stands.
    """
    edges = scratch.save(found.groupBy("context", "value").agg(F.max("kind").alias("seed")), "edges")
    seed = F.max("seed")
    values = edges.groupBy("value").agg(seed.alias("kind"), F.when(seed.isNotNull(), 1.0).otherwise(0.0).alias("worth"))
    for turn in range(turns):
        best = F.max(F.when(F.col("kind").isNotNull(), F.struct("worth", "kind")))["kind"]
        scored = edges.join(values, "value").groupBy("context").agg((F.sum("worth") / (F.count("*") + doubt)).alias("score"), best.alias("kind"))
        scored = scratch.save(scored, f"contexts-{turn}")
        top = edges.join(scored, "context").groupBy("value").agg(seed.alias("seed"), F.max(F.struct("score", "kind")).alias("top"))
        learned = F.when(F.col("top.score") >= confidence, F.col("top.kind"))
        values = top.select("value", F.coalesce("seed", learned).alias("kind"), F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.col("top.score")).alias("worth"))
    scratch.drop("edges", *(f"contexts-{turn}" for turn in range(turns - 1)))
    return scored.where((F.col("score") >= confidence) & F.col("kind").isNotNull()).select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``known`` and ``learned``: arrays of (kind, start, end), by kind and start.

    Columns of ``docs`` with these names are replaced. ``known`` are the checked patterns, ``learned`` what contexts add.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    # The caller's columns are numbered meanwhile, so that none has the name of a working column.
    names = {f"column_{k}": c for k, c in enumerate(c for c in docs.columns if c not in ("text", "known", "learned"))}
    rows = docs.select(*[F.col(c).alias(k) for k, c in names.items()], F.monotonically_increasing_id().alias("row"), scanned(F.col("text").cast("string")).alias("scan"))
    rows = scratch.save(rows.select(*names, "row", "scan.known", "scan.found"), "rows")
    found = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    contexts = confident_contexts(found.select("kind", "value", F.explode("contexts").alias("context")), scratch)
    unseen = found.where("kind is null").select("row", "start", "end", F.explode("contexts").alias("context")).join(contexts, "context")
    spans = unseen.groupBy("row", "start", "end").agg(F.min("kind").alias("kind")).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned"))
    learned = F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned")
    return rows.drop("found").join(spans, "row", "left").select(*[F.col(k).alias(c) for k, c in names.items()], "known", learned)


def written(spans: Column) -> Column:
    """``kind:start:end`` of spans by kind, in the order of ``KINDS``, then start, joined by commas."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""

    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), found.to_pylist()):
            if text is not None and own:
                parts, at = [], 0
                for s in sorted(own, key=lambda s: (s["start"], s["end"])):
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"<{s['kind']}>"]
                        at = s["end"]
                text = "".join(parts) + text[at:]
            out.append(text)
        return pa.array(out, pa.string())

    return F.arrow_udf(mask, "string")(text, spans)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null texts stay null."""
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    found = find_personal_data(keyed.select("id", "key", F.col("doc.text").alias("text"))).where(F.size("known") + F.size("learned") > 0)
    found = found.select(F.col("id").alias("found_id"), F.col("key").alias("found_key"), F.concat("known", "learned").alias("spans")).dropDuplicates(["found_id", "found_key"])
    joined = keyed.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), "left")
    text = masked(F.col("doc.text"), F.col("spans")).alias("text")
    return joined.select(*[text if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
