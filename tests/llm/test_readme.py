"""Smoke test for the example in the package README."""

import re
from pathlib import Path

from fitloom import llm
from fitloom.llm.tables import read_table


def test_example_runs(spark, tiny_dir):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "pages": read_table(spark, tiny_dir, "pages")}
    exec(re.search(r"```python\n(.*?)```", readme, re.S)[1], namespace)
    assert any(row.ids for row in namespace["tokens"].collect())
