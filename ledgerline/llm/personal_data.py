"""Personal data in texts: fixed patterns, and identifiers found by their context.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import settle

# What each kind looks like, a pattern of one character that every match holds, and the digits it must have.
# No pattern backtracks over long runs: a run of characters is entered at its start only.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", None),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", None),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", (16, 19)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "[+]", (8, 15)),
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What else may be an identifier: digits with signs between white space, an address without a dot.
CANDIDATES = {r"[0-9(+](?<!\S[0-9(+])[0-9().\x20-]*[0-9](?!\S)": "[0-9]",
              r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++": "@"}
# Digits that a candidate needs to pass for a number of any kind.
CANDIDATE_DIGITS = 7
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
# Items of an array that are gone through together.
BLOCK = 256

# A context is trusted from this share of known identifiers, and this many different ones. Those that
# a trusted context introduced in an earlier round are known too.
LEAST_TRUST, LEAST_KNOWN = 0.8, 5
# Contexts under this share don't pass trust on to what they hold.
LEAST_PASSED = 0.5
ROUNDS = 3


def running(items: Column, first: int, step: Callable[[Column, Column], Column]) -> Column:
    """For each item what `step` (number so far, item) made of those before it, from `first` on.

    What an aggregate holds is copied at every step, so it runs over blocks of
    BLOCK items and holds numbers only.
    """
    none = F.array().cast("array<int>").alias("all")

    def add(so_far: Column, item: Column) -> Column:
        return F.struct(step(so_far["at"], item).alias("at"), F.concat(so_far["all"], F.array(so_far["at"])).alias("all"))

    def add_block(done: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(done["at"].alias("at"), none), add, lambda part: F.struct(
            part["at"].alias("at"), F.concat(done["all"], part["all"]).alias("all")))

    blocks = F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda at: F.slice(items, at, BLOCK))
    return F.aggregate(blocks, F.struct(F.lit(first).alias("at"), none), add_block, lambda done: done["all"])


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of an array that it names several times but that is made once; null if the array is."""
    return F.flatten(F.transform(F.array(value), use))


def located(text: Column, pattern: str, needs: str) -> Column:
    """All matches from left to right: start and end in characters, the match, and the two words before it.

    Only texts in which `needs`, a single character, occurs are searched.
    """
    # Read backwards, the words before a match stand at the start, however long the gap is.
    context = lambda gap: F.lower(F.reverse(F.regexp_extract(F.reverse(gap), r"^\s*+(\S++\s++\S++)", 1)))
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    end = lambda at, piece: at + F.length(piece["gap"]) + F.coalesce(F.length(piece["hit"]), F.lit(0))
    span = lambda piece, at: F.when(piece["hit"].isNotNull(), F.struct(
        (at + F.length(piece["gap"])).alias("start"), end(at, piece).alias("end"), piece["hit"].alias("value"), context(piece["gap"]).alias("before")))
    spans = once(pieces, lambda p: F.filter(F.zip_with(p, running(p, 0, end), span), lambda s: s.isNotNull()))
    return F.coalesce(F.when(text.rlike(needs), spans), F.array()).cast(SPAN)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def known_spans(text: Column, kind: str) -> Column:
    """The spans of one kind whose match passes its checks; others are dropped, not tried again."""
    pattern, needs, length = KINDS[kind]
    checks = []
    if kind == "ip":
        checks.append(lambda v: v.rlike(r"^%s(?:\.%s){3}$" % (IP_PART, IP_PART)))
    if length:
        checks.append(lambda v: F.length(digits(v)).between(*length))
    if kind == "card":
        checks.append(lambda v: F.call_function("luhn_check", digits(v)))
    found = located(text, pattern, needs)
    return F.filter(found, lambda s: reduce(Column.__and__, [c(s["value"]) for c in checks])) if checks else found


def untouched(candidates: Column, known: Column) -> Column:
    """The candidates that share no character with a known span.

    In order of their start, the known spans before a candidate must end before it,
    and those after it must begin after its end.
    """
    row = lambda rank: lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"))
    reach = lambda at, s: F.when(s["rank"] == 0, F.greatest(at, s["end"])).otherwise(at)
    next_start = lambda at, s: F.when(s["rank"] == 0, F.least(at, s["start"])).otherwise(at)
    kept = lambda clear: lambda s, at: F.when((s["rank"] == 0) | clear(s, at), s)
    clear_before = lambda o: F.filter(F.zip_with(o, running(o, 0, reach), kept(lambda s, at: at <= s["start"])), lambda s: s.isNotNull())
    clear_after = lambda o: F.filter(F.zip_with(o, running(o, 2**31 - 1, next_start), kept(lambda s, at: at >= s["end"])), lambda s: s["rank"] == 1)
    ordered = F.array_sort(F.concat(F.transform(known, row(0)), F.transform(candidates, row(1))))
    free = once(F.reverse(once(ordered, clear_before)), clear_after)
    free = F.transform(free, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "value", "before")]))
    return F.when((F.size(candidates) > 0) & (F.size(known) > 0), free).otherwise(candidates)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, key (of its text), the spans of each kind
    and other, the candidates that no known span touches. Null texts are empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = settle(docs.select("doc_id", F.md5(text).alias("key"), *[known_spans(text, k).alias(k) for k in KINDS],
                              F.concat(*[located(text, p, needs) for p, needs in CANDIDATES.items()]).alias("other")), "spans")
    likely = F.filter("other", lambda c: c["value"].contains("@") | (F.length(digits(c["value"])) >= CANDIDATE_DIGITS))
    return rows.withColumn("other", untouched(likely, F.concat(*KINDS)))


def trusted_contexts(rows: DataFrame) -> DataFrame:
    """The contexts (before, kind) that introduce identifiers of a kind.

    Known spans are the seeds. Each context is as trustworthy as the mean trust
    in the different values that follow it; each unknown value is trusted as its
    contexts are, taken together. A few rounds of this let a context that mostly
    introduces known identifiers vouch for the others there, which in turn speak
    for their other contexts, also where no known span stands. Values count once per context, so copies of a text
    add nothing.
    """
    holds = lambda kind: F.explode(kind).alias("s")
    seeds = [rows.select(F.lit(k).alias("kind"), holds(k)) for k in KINDS]
    pairs = settle(reduce(DataFrame.unionByName, [*seeds, rows.select(F.lit(None).cast("string").alias("kind"), holds("other"))])
                   .where("s.before <> ''").select("kind", "s.before", "s.value").distinct(), "contexts")
    sizes = pairs.groupBy("before").agg(F.countDistinct("value").alias("n"))
    known = pairs.where("kind is not null").withColumn("trust", F.lit(1.0)).withColumn("sure", F.lit(True))
    unknown = pairs.where("kind is null").select("before", "value")
    trust, trusted = known, (F.col("share") >= LEAST_TRUST) & (F.col("known") >= LEAST_KNOWN)
    for _ in range(ROUNDS):
        contexts = settle(trust.groupBy("before", "kind").agg(F.sum("trust").alias("sum"), F.count_if("sure").alias("known"))
                          .join(sizes, "before").select("before", "kind", "known", (F.col("sum") / F.col("n")).alias("share")), "contexts")
        doubt = F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-6))))
        passed = (unknown.join(contexts.where(F.col("share") >= LEAST_PASSED), "before")
                  .groupBy("value", "kind").agg(F.least(1 - F.exp(doubt), F.lit(0.999)).alias("trust"), F.bool_or(trusted).alias("sure")))
        trust = known.unionByName(unknown.join(passed, "value").select("kind", "before", "value", "trust", "sure"))
    return contexts.where(trusted).select("before", "kind")


def discovered(rows: DataFrame) -> DataFrame:
    """Further spans that trusted contexts introduce: key and more, an array of (kind, start, end)."""
    candidates = rows.select("key", F.explode("other").alias("s")).select("key", "s.*")
    fits = F.col("value").contains("@") == (F.col("kind") == "email")
    return (candidates.join(trusted_contexts(rows), "before").where(fits)
            .groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the known spans by kind (email, ip, card,
    phone) and more, those that only their context gave away.

    Every text is searched whole. Null and empty texts have no spans; repeated
    rows each get a row; other columns are ignored.
    """
    rows = scan(docs)
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.join(discovered(rows), "key", "left").select("doc_id", *KINDS, F.coalesce("more", none).alias("more"))


def of_kind(spans: Column, kind: Column | None = None) -> Column:
    """The spans as (start, end, kind), which sorts them by place; `kind` where they don't say it."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                 (s["kind"] if kind is None else kind).alias("kind")))


def mask(docs: DataFrame) -> DataFrame:
    """`docs` with every span in `text` replaced by its kind, such as [EMAIL]; other columns and null texts stay."""
    found = discovered(scan(docs))
    text = F.coalesce(docs["text"], F.lit(""))
    joined = docs.select(F.struct("*").alias("doc"), F.md5(text).alias("key")).join(found, "key", "left")
    text = F.coalesce("doc.text", F.lit(""))
    more = F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    spans = F.concat(*[of_kind(known_spans(text, k), F.lit(k)) for k in KINDS], of_kind(more))

    def put(so_far: Column, s: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, F.greatest(s["start"] - so_far["at"], F.lit(0)))
        label = F.when(s["start"] >= so_far["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.concat(so_far["out"], kept, label).alias("out"))

    masked = F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    masked = F.when(F.col("doc.text").isNotNull(), masked)
    return joined.select(*[(masked if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
