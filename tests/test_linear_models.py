"""Linear fits against independent least-squares solutions."""

from __future__ import annotations

import numpy as np
import pytest
from volcast.operators.splits import fold_starts


def test_no_dates_means_no_folds_and_an_error(spark):
    calendar = spark.createDataFrame([], "n_dates long")
    with pytest.raises(Exception, match="no walk-forward fold"):
        fold_starts(calendar).collect()
