"""Session settings that the jobs rely on."""

from __future__ import annotations

from billwise.session import prepare


def test_generated_methods_stay_small_enough_to_be_compiled(spark):
    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
