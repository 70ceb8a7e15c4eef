import json
from skyledger.plans.store.monitoring import validate_files
from skyledger.sources.json_text import classify_json_lines
from tests.builders import timestamp_at, collect_row_counts, lines


def test_validation_reports_first_malformed_line(spark):
    sources = {"bad": [{}, " ", "z first", "a second", {}], "good": [{}]}
    records = {
        name: classify_json_lines(lines(spark, texts))
        for name, texts in sources.items()
    }
    assert collect_row_counts(validate_files(records).drop("filename")) == {
        ("bad", 2, 1, 2, 3, "z first", False): 1,
        ("good", 1, 0, 0, None, None, True): 1,
    }
