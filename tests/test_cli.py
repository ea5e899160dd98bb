"""Test the daily CLI workflow, from captures to SQL."""

import shutil

import pytest

from meteolake.cli import main
from tests.support import to_sorted_tuples


def test_refresh_requires_a_dataset(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--warehouse", "anywhere"])
    assert "choose at least one" in capsys.readouterr().err
