"""Resident stays, reconstructed from monthly snapshots whose dates are often missing or invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import RESIDENTS
from carelake.functions.dates import feed_month
from carelake.operators.skew import salted_join
from carelake.plans.cleaning import clean
from carelake.plans.layout import open_bronze
from carelake.session import materialize, new_work_folder
from carelake.sources.tables import TableFolder, feed_schema


def validate_stay_dates(residents: DataFrame) -> DataFrame:
    """Add `month`, validated `admitted` and `discharged` dates, and a `problems` array to cleaned snapshots.

    An admission date that is missing or after month end is replaced with the resident's latest valid one as of
    that month end. A discharge date before the admission or the start of the month is ignored.
    """
    df = residents.withColumn("month", feed_month(RESIDENTS))
    valid_admit = F.when(
        F.col("admit_date") <= F.last_day("month"), F.col("admit_date")
    )
    # The collected sets are bounded at one entry per calendar day, regardless of the row count per ID.
    dates = df.groupBy("resident_id").agg(
        F.collect_set(valid_admit).alias("admissions"),
        F.collect_set(F.when(valid_admit.isNull(), F.col("month"))).alias("gaps"),
    )
    latest_admit = F.array_max(
        F.filter("admissions", lambda day: day <= F.last_day("month"))
    )
    fill_values = dates.withColumn("month", F.explode("gaps")).select(
        "resident_id", "month", latest_admit.alias("fill")
    )
    filled = salted_join(df, fill_values, ["resident_id", "month"]).withColumn(
        "admitted", F.coalesce(valid_admit, "fill")
    )

    discharge = F.col("discharge_date")
    checks = {
        "no resident id": F.col("resident_id").isNull(),
        "no month in the file name": F.col("month").isNull(),
        "admitted after the month": F.col("admit_date") > F.last_day("month"),
        "no known admission": F.col("admitted").isNull(),
        "discharged before the admission": discharge < F.col("admitted"),
        "discharged before the month": discharge < F.col("month"),
    }
    return filled.drop("fill").withColumns(
        {
            "discharged": F.when(
                discharge >= F.greatest("admitted", "month"), discharge
            ),
            "problems": F.array_compact(
                F.array(
                    *(
                        F.when(condition, message)
                        for message, condition in checks.items()
                    )
                )
            ),
        }
    )


def sessionize_stays(validated: DataFrame) -> DataFrame:
    """Return one row per stay. An admission starts a new stay only if the previous stay has ended by then.

    A stay's admit date is the one reported in the most months, which guards against an occasional wrong year.
    """
    admissions = (
        validated.dropna(subset=["resident_id", "admitted"])
        .groupBy("resident_id", "admitted")
        .agg(
            F.max("discharged").alias("discharged"),
            F.collect_set("month").alias("months"),
        )
    )
    admission_window = Window.partitionBy("resident_id").orderBy("admitted")
    last_discharge = F.max("discharged").over(
        admission_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # When several admissions follow the same discharge, the first starts a stay and the rest merge into it.
    flagged = admissions.withColumn(
        "follows", F.coalesce(last_discharge <= F.col("admitted"), F.lit(False))
    )
    has_open_stay = F.lag(
        F.col("follows") & F.col("discharged").isNull(), default=False
    ).over(admission_window)
    numbered = flagged.withColumn(
        "opens", F.col("follows") & ~has_open_stay
    ).withColumn(
        "stay_number", (F.count_if("opens").over(admission_window) + 1).cast("int")
    )
    stays = numbered.groupBy("resident_id", "stay_number").agg(
        F.min_by("admitted", F.struct(-F.size("months"), "admitted")).alias(
            "admit_date"
        ),
        F.max("discharged").alias("discharge_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list("months"))))
        .cast("long")
        .alias("months_listed"),
    )
    previous_discharge = F.lag("discharge_date").over(
        Window.partitionBy("resident_id").orderBy("stay_number")
    )
    days_away = F.datediff("admit_date", previous_discharge).alias("days_away")
    return stays.select(
        "resident_id",
        "stay_number",
        "admit_date",
        "discharge_date",
        days_away,
        "months_listed",
    )


def resident_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each resident's stays and the number of days between them.

    Also parses month-first dates. Overwrites the `doubtful_stay_rows` table with rows that fail validation.
    """
    raw = open_bronze(spark, data_dir).read(RESIDENTS, feed_schema(RESIDENTS))
    validated = materialize(
        validate_stay_dates(clean(raw.distinct(), RESIDENTS, month_first=True))
    )
    output = TableFolder(spark, output_dir or new_work_folder(spark, "stays"))
    output.replace("doubtful_stay_rows", validated.filter(F.size("problems") > 0))
    return sessionize_stays(validated)
