"""The schema profile lists every column of every input table."""

from basketlens.plans.sales import schema_profile
from basketlens.sources.tables import read_table


def test_all_tables_are_described(spark, sf0001):
    rows = schema_profile(spark, sf0001).collect()
    tables = {r.table_name for r in rows}
    assert len(tables) == 11 and "product_costs" in tables
    for name in tables:
        df, own = read_table(spark, sf0001, name), sorted((r for r in rows if r.table_name == name), key=lambda r: r.ordinal)
        assert [(r.column_name, r.data_type) for r in own] == df.dtypes
        assert {(r.rows, r["columns"]) for r in own} == {(df.count(), len(df.columns))}
