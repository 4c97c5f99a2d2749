from patronscope.plans.quality import validate_inputs
from patronscope.sources.schemas import HOLDINGS
from tests.made_up import make_inputs
from tests.support import physical_plan, rows


def test_full_rows_are_compared_only_for_duplicate_keys(spark):
    unique_rows = [{"pk_cid": customer} for customer in range(10, 20)]
    duplicates = [
        {"pk_cid": key, "loans": loans} for key in (1, None) for loans in (0, 0, 1)
    ]
    findings = validate_inputs(make_inputs(spark, {HOLDINGS: unique_rows + duplicates}))
    holdings_findings = findings.filter(findings.table_name == HOLDINGS.name).drop(
        "table_name"
    )
    assert rows(holdings_findings) == [
        ("bad_flag", 16),
        ("repeated_key", 4),
        ("repeated_row", 2),
    ]
    assert "LeftSemi" in physical_plan(holdings_findings)
