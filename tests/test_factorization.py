import math

import numpy as np
from sparkmine.plans import reference_sql
from sparkmine.runtime import StepStore


def test_dot_product_is_the_same_beyond_the_unrolled_width(spark):
    from sparkmine.functions import dot_upto

    row = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0])], "a array<double>, b array<double>")
    assert row.select(dot_upto("a", "b", 3), dot_upto("a", "b", 1000)).first() == (14.0, 14.0)
