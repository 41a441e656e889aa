"""Analyses of care histories: readmissions, costs after a diagnosis, conditions
that occur together and the greatest number of encounters at one time.

One patient or encounter class can own a large share of all rows. No step here
gathers the rows of such a key: they are first reduced to, or split by, days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READMISSION_DAYS = 30
FOLLOW_UP_DAYS = 365
_DAY_MICROS = 86_400_000_000


def inpatient_readmissions(enc: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Each hospital stay with the patient's next admission and whether it came within ``days``.

    An admission counts only if it begins later than the stay ends. It is looked up
    among those of the day on which the stay ends, then among the first admissions
    of later days, so that a patient's stays are never sorted all together.
    """
    stays = (enc.where((F.col("encounterclass") == "inpatient") & (F.col("stop") >= F.col("start")))
             .select("id", "patient", "start", "stop").distinct())
    admitted = F.struct(F.col("start").alias("at"), F.lit(False).alias("ends"),
                        F.lit(None).cast("string").alias("id"), F.lit(None).cast("timestamp").alias("start"))
    discharged = F.struct(F.col("stop").alias("at"), F.lit(True).alias("ends"), "id", "start")
    moments = (stays.select("patient", F.explode(F.array(admitted, discharged)).alias("m"))
               .select("patient", "m.*").withColumn("day", F.to_date("at")))
    admission = F.when(~F.col("ends"), F.col("at"))
    # Latest first, and discharges before admissions of the same moment: those don't follow the stay.
    same_day = (Window.partitionBy("patient", "day").orderBy(F.desc("at"), F.desc("ends"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later_days = Window.partitionBy("patient").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    first_of_later_days = (moments.groupBy("patient", "day").agg(F.min(admission).alias("first"))
                           .select("patient", "day", F.last("first", ignorenulls=True).over(later_days).alias("later")))
    followed = (moments.withColumn("soon", F.last(admission, ignorenulls=True).over(same_day)).where("ends")
                .join(first_of_later_days, ["patient", "day"])
                .select("id", "patient", "start", F.col("at").alias("stop"),
                        F.coalesce("soon", "later").alias("next_start")))
    wait = F.unix_micros("next_start") - F.unix_micros("stop")
    return followed.withColumn("readmitted", F.coalesce(wait <= F.lit(days * _DAY_MICROS), F.lit(False)))


def condition_first_year_cost(cond: DataFrame, enc: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per condition, the encounters and claims of its patients in the ``days`` after their first diagnosis.

    The period begins at midnight, so whole days of a patient's encounters lie
    inside or outside: they are added up by day before they meet the diagnoses.
    """
    day = F.when(F.col("start").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("start").try_cast("date"))
    diagnosed = (cond.select("patient", "condition", day.alias("first_day"))
                 .where(F.col("patient").isNotNull() & F.col("condition").isNotNull() & F.col("first_day").isNotNull())
                 .groupBy("patient", "condition").agg(F.min("first_day").alias("first_day")))
    care = (enc.where(F.col("start").isNotNull()).groupBy("patient", F.to_date("start").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("total_claim_cost").alias("cost")))
    d, c = diagnosed.alias("d"), care.alias("c")
    within = F.datediff("c.day", "d.first_day").between(0, days - 1)
    followed = (d.join(c, (F.col("d.patient") == F.col("c.patient")) & within)
                .groupBy("d.condition").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")))
    totals = diagnosed.groupBy("condition").agg(F.count("*").alias("patients")).join(followed, "condition", "left")
    cost = F.coalesce("cost", F.lit(0.0))
    return totals.select("condition", "patients", F.coalesce("n", F.lit(0)).alias("encounters"),
                         cost.alias("total_claim_cost"), (cost / F.col("patients")).alias("cost_per_patient"))


def condition_pairs(cond: DataFrame) -> DataFrame:
    """Pairs of conditions that patients have both of, and how much more often than by chance (lift).

    Patients with the same set of conditions are counted first, so pairs are
    made once for each different set. A set holds each condition name once.
    """
    known = cond.where(F.col("patient").isNotNull() & F.col("condition").isNotNull())
    sets = (known.groupBy("patient").agg(F.array_sort(F.collect_set("condition")).alias("names"))
            .groupBy("names").agg(F.count("*").alias("n")))
    single = sets.select(F.explode("names").alias("name"), "n").groupBy("name").agg(F.sum("n").alias("n"))
    both = (sets.select("names", "n", F.posexplode("names").alias("i", "condition_a"))
            .select("condition_a", "n", F.explode(F.expr("slice(names, i + 2, size(names))")).alias("condition_b"))
            .groupBy("condition_a", "condition_b").agg(F.sum("n").alias("patients_both")))
    everyone = sets.agg(F.sum("n").cast("double")).scalar()
    return (both.join(single.select(F.col("name").alias("condition_a"), F.col("n").alias("patients_a")), "condition_a")
            .join(single.select(F.col("name").alias("condition_b"), F.col("n").alias("patients_b")), "condition_b")
            .select("condition_a", "condition_b", "patients_a", "patients_b", "patients_both",
                    (F.col("patients_both") * everyone
                     / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift")))


def encounter_peak_load(enc: DataFrame) -> DataFrame:
    """Per encounter class and UTC day, how many encounters were in progress and how many at most at once.

    Encounters are reduced to the changes of the number in progress at each
    moment. Days are swept apart from each other; what each day begins with is
    the sum of the changes of earlier days, and days without any change repeat
    the number of the day before. Long encounters are thus never copied to their days.
    """
    # Long texts take part in telling repeated rows apart only by their digest.
    rows = (enc.where(F.col("encounterclass").isNotNull() & (F.col("stop") > F.col("start")))
            .withColumn("reasondescription", F.sha2("reasondescription", 256)).distinct())
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))
    moments = (rows.select("encounterclass", F.explode(F.array(begins, ends)).alias("m"))
               .groupBy("encounterclass", F.col("m.at").alias("at"))
               .agg(F.sum("m.change").alias("change"), F.count_if(F.col("m.change") > 0).alias("begun"))
               .withColumn("day", F.to_date("at")))
    midnight = F.col("day").cast("timestamp")
    sweep = Window.partitionBy("encounterclass", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = F.struct(F.col("level"), (-F.unix_micros("at")).alias("earliest"))
    at_midnight = F.col("at") == midnight
    by_day = (moments.withColumn("level", F.sum("change").over(sweep))
              .groupBy("encounterclass", "day")
              .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"), F.max(level).alias("top"),
                   F.sum(F.when(at_midnight, F.col("begun") - F.col("change"))).alias("ended_at_midnight")))
    days = Window.partitionBy("encounterclass").orderBy("day")
    before = F.coalesce(F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = by_day.withColumn("before", before).withColumn("next_day", F.lead("day").over(days))
    # Without a change at midnight, the day begins with the number of the day before.
    from_start = F.col("ended_at_midnight").isNull() & (F.col("top.level") <= 0)
    busy = carried.select(
        "encounterclass", "day",
        (F.col("before") + F.col("begun") - F.coalesce("ended_at_midnight", F.lit(0))).alias("encounters"),
        (F.col("before") + F.when(from_start, F.lit(0)).otherwise(F.col("top.level"))).alias("peak"),
        F.when(from_start, midnight).otherwise(F.timestamp_micros(-F.col("top.earliest"))).alias("peak_start"))
    lasting = F.col("before") + F.col("change")
    quiet = (carried.where((lasting > 0) & (F.datediff("next_day", "day") > 1))
             .select("encounterclass", lasting.alias("encounters"),
                     F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"))
             .select("encounterclass", "day", "encounters", F.col("encounters").alias("peak"),
                     midnight.alias("peak_start")))
    return busy.where("encounters > 0").unionByName(quiet)
