"""Jobs over a run folder: resuming, and the refresh of the contact list."""

from __future__ import annotations

import pytest

from tillroll.plans import export
from tillroll.sources.sinks import MissingTablesError


def test_resuming_without_earlier_tables_names_them(spark, sf0001, tmp_path):
    with pytest.raises(MissingTablesError, match="clean_retail.*dim_customer"):
        export.run_all(spark, sf0001, out=str(tmp_path), start_at="churn_study")
