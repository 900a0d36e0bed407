import re
from pathlib import Path

from farelake.catalog import discover_jobs
from farelake.tools import TOOLS


def test_readme_lists_every_command():
    documented = set(
        re.findall(r"`(\w+)`", (Path(__file__).parent.parent / "README.md").read_text())
    )
    assert {*discover_jobs(), *(tool.__name__ for tool in TOOLS)} - documented == set()
