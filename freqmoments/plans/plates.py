"""Jobs that follow plates: through time, across tables and across spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqmoments.functions.dates import written_date
from freqmoments.functions.joins import null_safe_join
from freqmoments.operators import bjkst, exact, tug_of_war
from freqmoments.operators.running import running_totals
from freqmoments.plans import reference_sql as R
from freqmoments.plans.feed import distinct_events, read_feed
from freqmoments.plans.results import rel_error
from freqmoments.sources.store import cut_lineage, store
from freqmoments.sources.tables import key_projection, read_table


def plate_join_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that joining the citations to the feed on the plate would give: predicted from stored counters, and exact.

    The exact number comes from the two frequency vectors, so the join itself never runs.
    """
    bags = [key_projection(read_table(spark, folder, t), "plate_id") for t in ("citations", "citation_feed")]
    estimate = tug_of_war.tow_join_size(*[store(tug_of_war.tow_f2_counters(b), "join-counters") for b in bags])
    one, other = (exact.key_frequencies(b) for b in bags)
    pairs = null_safe_join(one, other.withColumnRenamed("freq", "matches"), ["key"], "inner")
    size = pairs.agg(F.coalesce(F.sum(F.col("freq") * F.col("matches")), F.lit(0)).alias("exact"))
    return (size.crossJoin(F.broadcast(estimate))  # one row each
            .withColumn("rel_error", rel_error(F.col("estimate"), F.col("exact"))))


PLATE_JOIN_SIZE_SQL = f"""
with x as (select coalesce(sum(a.n * b.n), 0) as exact
           from (select plate_id, count(*) as n from citations group by 1) a
           join (select plate_id, count(*) as n from citation_feed group by 1) b on a.plate_id is not distinct from b.plate_id),
c as (select d.range as d, w.range as w, coalesce(sum({R.sign('plate_id', 'd.range', 'w.range')}), 0) as n
      from range(3) d, range(10) w left join citations on true group by 1, 2),
f as (select d.range as d, w.range as w, coalesce(sum({R.sign('plate_id', 'd.range', 'w.range')}), 0) as n
      from range(3) d, range(10) w left join citation_feed on true group by 1, 2),
m as (select d, cast(trunc(sum(c.n * f.n) / 10) as bigint) as m from c join f using (d, w) group by d),
e as (select {R.upper_median("list(m)")} as estimate from m)
select cast(exact as bigint) as exact, estimate, case when exact <> 0 then (estimate - exact) / cast(exact as double) end as rel_error
from x, e
"""


def shared_plates_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """How many plates the citations and the feed have in common, from two stored BJKST samples."""
    samples = [store(bjkst.bjkst_sketch(read_table(spark, folder, t), "plate_id"), "plate-sample") for t in ("citations", "citation_feed")]
    return bjkst.bjkst_shared(*samples)


_LEVELS = f"""select distinct plate_id as key, cast(t.range as integer) as trial, {R.key_level('plate_id', 't.range')} as level"""

SHARED_PLATES_ESTIMATE_SQL = f"""
with a as ({_LEVELS} from citations, range(5) t), b as ({_LEVELS} from citation_feed, range(5) t),
n as (select trial, side, j.range as j, count(*) filter (where level >= j.range) as n
      from (select *, 1 as side from a union all select *, 2 from b), range(62) j group by all),
z as (select trial, cast(max(z) as integer) as z from (select trial, side, min(j) as z from n where n <= 5200 group by all) group by 1),
s as (select z.trial, z.z, count(a.trial) as shared
      from z left join (a join b on a.trial = b.trial and a.key is not distinct from b.key) on a.trial = z.trial and a.level >= z.z group by all)
select trial, z, shared, (select {R.upper_median("list(shared * pow(2, z))")} from s) as estimate from s
"""


def feed_plate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each event of the feed with its plate's earlier citations: those on file, and those earlier in the feed.

    Events without a plate share one history, and a few plates hold much of the feed. So histories are counted as running
    totals that split large groups. The count on file opens its plate's history, which spares a
    join on the plate.
    """
    events = cut_lineage(distinct_events(read_feed(spark, folder)).select("event_id", "plate_id", "event_time"), "feed-events")
    filed = read_table(spark, folder, "citations").select("plate_id", "summons_number").distinct()
    nothing = F.lit(0).cast("bigint")
    moments = (events.groupBy("plate_id", "event_time").agg(F.count("*").alias("events"))
               .select("plate_id", F.lit(1).alias("part"), "event_time", "events", nothing.alias("filed")))
    openings = filed.groupBy("plate_id").agg(F.count("*").alias("filed")).select(
        "plate_id", F.lit(0).alias("part"), F.lit(None).cast("timestamp").alias("event_time"), nothing.alias("events"), "filed")
    history = running_totals(openings.unionByName(moments), ["plate_id"], ["part", "event_time"],
                             {"until_now": "events", "on_file": "filed"})
    history = history.where("part = 1").select("plate_id", "event_time", "on_file", (F.col("until_now") - F.col("events")).alias("earlier"))
    return null_safe_join(events, history, ["plate_id", "event_time"], "inner").select("event_id", "plate_id", "on_file", "earlier")


FEED_PLATE_HISTORY_SQL = """
with e as (select distinct event_id, plate_id, event_time from citation_feed),
f as (select plate_id, count(distinct summons_number) as n from citations group by 1)
select event_id, e.plate_id, coalesce(f.n, 0) as on_file,
       count(*) over (partition by e.plate_id order by event_time range between unbounded preceding and current row)
       - count(*) over (partition by e.plate_id, event_time) as earlier
from e left join f on e.plate_id is not distinct from f.plate_id
"""


def monthly_plate_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of issue: plates cited, plates never cited before, and all plates so far.

    Each plate is new once, in its first month, so the running total adds up new plates instead of
    counting distinct ones again. Undated records come last, as a month of their own.
    """
    dated = read_table(spark, folder, "citations").select(
        "plate_id", F.date_format(written_date(F.col("issue_date")), "yyyy-MM").alias("month"))
    cited = cut_lineage(dated.distinct(), "plate-months")
    first = cited.groupBy("plate_id").agg(F.min("month").alias("month"))  # null only if never dated
    new = first.groupBy("month").agg(F.count("*").alias("new_plates"))
    months = null_safe_join(cited.groupBy("month").agg(F.count("*").alias("plates")), new, ["month"])
    so_far = Window.orderBy(F.asc_nulls_last("month"))  # one row per month
    return (months.withColumn("new_plates", F.coalesce("new_plates", F.lit(0)))
            .select("month", "plates", "new_plates", F.sum("new_plates").over(so_far).alias("total_plates")))


MONTHLY_PLATE_GROWTH_SQL = """
with d as (select plate_id, case when regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                 then substr(issue_date, 7) || '-' || substr(issue_date, 1, 2) || '-' || substr(issue_date, 4, 2)
                                 when regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then issue_date end as day from citations),
m as (select distinct plate_id, case when try_cast(day as date) is not null and day >= '0001' then substr(day, 1, 7) end as month from d),
n as (select plate_id, min(month) as month from m group by 1)
select month, plates, coalesce(new_plates, 0) as new_plates,
       cast(sum(coalesce(new_plates, 0)) over (order by month nulls last) as bigint) as total_plates
from (select month, count(*) as plates from m group by 1) a
left join (select month as first, count(*) as new_plates from n group by 1) b on a.month is not distinct from b.first
"""


PLATE_GROUPS = 1 << 20


def plate_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Plates written in more than one way, with their most usual spelling.

    Spellings are one plate if they agree in their letters and digits, whatever the case. Of equally usual ones the first in order counts.

    Only one of a plate's spellings can be the plain plate itself, so plates that no citation spells otherwise need no
    counting. Those that remain are named by hash groups: at most PLATE_GROUPS numbers are broadcast, however many plates there
    are. Plates that share a group by chance are counted too, and drop out at the end.
    """
    other = F.col("plate_id").rlike("[^A-Z0-9]")
    plate = F.when(other, F.upper(F.regexp_replace("plate_id", "[^A-Za-z0-9]", ""))).otherwise(F.col("plate_id"))
    citations = read_table(spark, folder, "citations").select("plate_id", "summons_number").distinct()
    group = F.xxhash64(plate).bitwiseAND(PLATE_GROUPS - 1)
    varied = citations.where(other).select(group.alias("varied")).distinct()
    citations = citations.join(F.broadcast(varied), group == F.col("varied"), "left_semi")
    spelt = citations.groupBy("plate_id").agg(F.count("*").alias("citations")).withColumn("plate", plate).where("plate != ''")
    return (spelt.groupBy("plate").agg(
        F.count("*").alias("spellings"), F.sum("citations").alias("citations"),
        F.min(F.struct((-F.col("citations")).alias("rank"), "plate_id"))["plate_id"].alias("usual")).where("spellings > 1"))


PLATE_SPELLINGS_SQL = """
with s as (select upper(regexp_replace(plate_id, '[^A-Za-z0-9]', '', 'g')) as plate, plate_id, count(distinct summons_number) as n
           from citations where plate_id is not null group by all)
select plate, count(*) as spellings, cast(sum(n) as bigint) as citations, first(plate_id order by n desc, encode(plate_id)) as usual
from s where plate <> '' group by plate having count(*) > 1
"""


ACTIVE_DAYS = 30


def active_plates_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plates active on each day, with an event in the last 30 days, and how many became active or lapsed.

    Each plate's days are joined into spans during which it stays active. A span adds one plate on its first day and takes one
    away after its last, so a day's number is a running total over the days and no day looks back at 30 others.
    """
    day = F.to_date(F.to_utc_timestamp("event_time", F.current_timezone()))
    days = cut_lineage(read_feed(spark, folder).select("plate_id", day.alias("day")).distinct(), "plate-days")
    by_plate = Window.partitionBy("plate_id").orderBy("day")
    # A plate has one row a day at most.
    ends = days.select("day", F.date_sub(F.col("day"), ACTIVE_DAYS).alias("from"), F.lag("day").over(by_plate).alias("before"),
                       F.lead("day").over(by_plate).alias("after"), F.date_add("day", ACTIVE_DAYS).alias("out"))
    entered = ends.where("before is null or before < from").groupBy("day").agg(F.count("*").alias("entered"))
    lapsed = ends.where("after is null or after > out").groupBy(F.col("out").alias("day")).agg(F.count("*").alias("lapsed"))
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    counts = calendar.join(entered, "day", "left").join(lapsed, "day", "left").fillna(0, ["entered", "lapsed"])
    active = F.sum(F.col("entered") - F.col("lapsed")).over(Window.orderBy("day"))  # one row per day
    return counts.select("day", active.alias("active"), "entered", "lapsed")


ACTIVE_PLATES_BY_DAY_SQL = """
with e as (select distinct plate_id, cast(timezone('UTC', event_time) as date) as day from citation_feed),
c as (select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as day from e),
a as (select distinct c.day, plate_id from c join e on e.day between c.day - 29 and c.day),
b as (select day, plate_id, 1 as today, 0 as yesterday from a
      union all select cast(day + 1 as date), plate_id, 0, 1 from a where day < (select max(day) from c)),
m as (select day, plate_id, max(today) as t, max(yesterday) as y from b group by all)
select day, cast(sum(t) as bigint) as active, count(*) filter (where t > y) as entered, count(*) filter (where y > t) as lapsed
from m group by day
"""
