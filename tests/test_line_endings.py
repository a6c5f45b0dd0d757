"""Line endings of uploaded sheets, and exports whose files order their columns differently."""

from __future__ import annotations

from datetime import datetime

import pytest

from talentscope.sources import delimited


def test_files_with_other_column_order_are_not_mixed_up(spark, tmp_path):
    names = [field.name for field in delimited.VERDICTS_CSV_SCHEMA.fields]
    for number, order in enumerate((names, names[::-1])):
        (tmp_path / f"{number}.csv").write_text(";".join(order) + "\n" + ";".join(str(names.index(n)) for n in order) + "\n")
    with pytest.raises(Exception, match="header"):
        delimited.read_verdicts_csv(spark, str(tmp_path)).collect()
