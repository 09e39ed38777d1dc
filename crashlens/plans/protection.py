"""Which makes protect their occupants better than the vehicle they collide with.

Two vehicles in one crash meet the same force, so the one whose occupants are
hurt less did better.  Each such crash is a match between two makes, and the
scores are those of a Bradley-Terry model: a make with score ``a`` wins against
one with score ``b`` with probability ``a / (a + b)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import UNIT_KEY

#: Injury severities from the least harm to the worst.
HARM_ORDER = ("NOT INJURED", "POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED")

MAKE_MATCHES_SQL = f"""
WITH harmed AS (
  SELECT CRASH_ID, UNIT_NBR, MAX(list_position({list(HARM_ORDER)}, PRSN_INJRY_SEV_ID)) AS harm
  FROM persons WHERE PRSN_INJRY_SEV_ID IN {HARM_ORDER} GROUP BY ALL
), pairs AS (
  SELECT a.VEH_MAKE_ID AS one, b.VEH_MAKE_ID AS other, x.harm AS harm_one, y.harm AS harm_other
  FROM (SELECT DISTINCT * FROM units) a
  JOIN (SELECT DISTINCT * FROM units) b ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR <> b.UNIT_NBR
  JOIN harmed x ON x.CRASH_ID = a.CRASH_ID AND x.UNIT_NBR = a.UNIT_NBR
  JOIN harmed y ON y.CRASH_ID = b.CRASH_ID AND y.UNIT_NBR = b.UNIT_NBR
  WHERE a.CRASH_ID IN (SELECT CRASH_ID FROM units GROUP BY CRASH_ID HAVING COUNT(DISTINCT UNIT_NBR) = 2)
)
SELECT one AS winner, other AS loser, COUNT(*) AS crashes FROM pairs
WHERE one <> other AND one <> 'NA' AND other <> 'NA' AND harm_one < harm_other GROUP BY ALL
"""


def make_matches(units: DataFrame, persons: DataFrame) -> DataFrame:
    """How often each make came off better than each other one: ``winner``, ``loser``, ``crashes``.

    Counts crashes of exactly two units with different known makes whose worst
    recorded injuries differ.  Units and persons meet in one aggregation, so
    repeated rows and crashes with very many rows collapse before the shuffle.
    """
    harm = F.array_position(F.array(*map(F.lit, HARM_ORDER)), F.col("PRSN_INJRY_SEV_ID")).cast("int")
    rows = units.select(*UNIT_KEY, "VEH_MAKE_ID", F.lit(True).alias("is_unit"), F.lit(None).cast("int").alias("harm")).unionByName(
        persons.select(*UNIT_KEY, F.lit(None).cast("string").alias("VEH_MAKE_ID"), F.lit(False).alias("is_unit"), harm.alias("harm"))
    )
    one_each = rows.groupBy(*UNIT_KEY).agg(
        F.max("is_unit").alias("is_unit"), F.max("VEH_MAKE_ID").alias("make"), F.max(F.when(F.col("harm") > 0, F.col("harm"))).alias("harm")
    )
    unit = F.struct("UNIT_NBR", "make", "harm")
    pairs = one_each.where("is_unit").groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"), F.min(unit).alias("a"), F.max(unit).alias("b"))
    decided = pairs.where("n = 2 AND a.make <> b.make AND a.make <> 'NA' AND b.make <> 'NA' AND a.harm <> b.harm")
    first_won = F.col("a.harm") < F.col("b.harm")
    winner, loser = F.when(first_won, F.col("a.make")).otherwise(F.col("b.make")), F.when(first_won, F.col("b.make")).otherwise(F.col("a.make"))
    return decided.groupBy(winner.alias("winner"), loser.alias("loser")).agg(F.count(F.lit(1)).alias("crashes"))


def bradley_terry_scores(winners: np.ndarray, losers: np.ndarray, counts: np.ndarray, players: int) -> np.ndarray:
    """Most likely scores after one more win and loss of each player against one whose score is 1.

    Newton's method on the logarithms of the scores.  The likelihood is strictly
    concave in them, so there is one solution, and a step has gone too far when
    the slope along it turns round; then it is halved.
    """
    won = np.zeros((players, players))
    np.add.at(won, (winners, losers), counts)

    def chances(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of winning against each other player, and against the one whose score is 1."""
        return 1 / (1 + np.exp(x - x[:, None])), 1 / (1 + np.exp(-x))

    def slope(x: np.ndarray) -> np.ndarray:
        """Wins that were not expected less losses that were not."""
        chance, alone = chances(x)
        return np.sum(won * chance.T, axis=1) - np.sum(won.T * chance, axis=1) + 1 - 2 * alone

    x = np.zeros(players)
    for _ in range(200):
        chance, alone = chances(x)
        weight = (won + won.T) * chance * chance.T
        step = np.linalg.solve(np.diag(weight.sum(axis=1) + 2 * alone * (1 - alone)) - weight, slope(x))
        if np.abs(step).max(initial=0) < 1e-12:
            break
        rise = slope(x) @ step
        while np.abs(step).max() > 1e-9 and slope(x + step) @ step < -0.9 * rise:
            step, rise = step / 2, rise / 2
        x = x + step
    return np.exp(x)


def make_protection_scores(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per make: crashes won and lost against another make, and its protection score.

    Spark reduces all crashes to one count per pair of makes.  Only these counts
    reach the driver, where the model is solved: their number depends on how many
    makes there are, not on how many crashes.
    """
    counted = make_matches(units, persons).toPandas()
    makes = sorted({*counted["winner"], *counted["loser"]})
    number = {make: n for n, make in enumerate(makes)}
    winners, losers = (counted[side].map(number).to_numpy(dtype=np.int64) for side in ("winner", "loser"))
    crashes = counted["crashes"].to_numpy(dtype=np.int64)
    won, lost = np.zeros(len(makes), np.int64), np.zeros(len(makes), np.int64)
    np.add.at(won, winners, crashes)
    np.add.at(lost, losers, crashes)
    scores = bradley_terry_scores(winners, losers, crashes, len(makes))
    rows = list(zip(makes, won.tolist(), lost.tolist(), scores.tolist()))
    return units.sparkSession.createDataFrame(rows, "VEH_MAKE_ID string, wins long, losses long, score double")
