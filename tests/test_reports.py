"""Expected prices and the reports on toxicity classifiers, on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.plans import price_model
from lumenstat.plans.comments import LABELS


def _listing_lines(spark):
    rnd, rows = random.Random(3), []
    for i in range(120):
        area = rnd.choice(["North", " north ", "South", None])
        price = rnd.choice([str(rnd.randint(20, 400))] * 6 + ["$90", None])
        nights = rnd.choice([1, 2, 30, None]) if i % 9 == 0 else rnd.randint(1, 9)
        rows += [(i, rnd.choice(["flat", "room", "loft"]), area, price, nights, rnd.randint(0, 50), rnd.randint(0, 365),
                  dt.datetime(2026, 3, day), "f", 3 * i + day) for day in (1, 2)]
    return spark.createDataFrame(rows + rows[:5], "listing_id long, room_type string, neighbourhood_group string, price string, "
                                 "minimum_nights int, number_of_reviews int, availability_365 int, scraped_at timestamp, "
                                 "source_file string, line_no long")


def test_expected_prices_equal_plain_least_squares(spark, scratch):
    used = price_model.priced_listings(_listing_lines(spark)).toPandas()
    areas, rooms = used["area"].fillna("?"), used["room_type"]
    assert used["listing_id"].is_unique and set(areas) == {"north", "south", "?"}
    design = np.column_stack([np.ones(len(used)), *[areas == a for a in set(areas)], *[rooms == r for r in set(rooms)],
                              *[used[c] for c in price_model.FIGURES]]).astype(float)
    fitted = design @ np.linalg.lstsq(design, used["price"], rcond=None)[0]
    out = price_model.expected_price_job(spark, _listing_lines(spark), f"{scratch}/prices")
    got = {r.listing_id: r.expected_price for r in out.collect()}
    assert got == pytest.approx(dict(zip(used["listing_id"], fitted, strict=True)), rel=1e-9)


def test_expected_prices_without_usable_listings(spark, scratch):
    none = _listing_lines(spark).withColumn("price", F.lit("free"))
    assert price_model.expected_price_job(spark, none, f"{scratch}/prices").count() == 0


@pytest.fixture
def corpus(spark, scratch):
    # Made-up comments: toxic ones say "zzbad", insults are never labelled, threats have one class.
    rnd, rows = random.Random(5), []
    words = ["river", "house", "green", "quiet", "window", "coffee", "paper", "train"]
    for i in range(200):
        toxic = i % 4 == 0
        text = " ".join(rnd.choices(words, k=6)) + (" zzbad" if toxic else "")
        rows.append((f"{i:016x}", text if i % 50 != 1 else None, "1" if toxic else "0", rnd.choice(["0", "1", "-1", None]),
                     "0", None, "1" if i > 190 else "0", dt.datetime(2026, 1, 1) + dt.timedelta(hours=i // 2)))
    spark.createDataFrame(rows, "comment_id string, comment_text string, toxic string, obscene string, threat string, "
                          "insult string, identity_hate string, posted_at timestamp").write.parquet(f"{scratch}/comments.parquet")
    return scratch
