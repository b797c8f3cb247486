"""The key audit on tables that are larger than a task."""

import pytest

from tests.support import row_multiset, day
from tieout.operators.quality import KEYED_TABLES, find_key_violations
from tieout.schemas import GL_ENTRIES, VENDOR


@pytest.mark.usefixtures("tiny_tasks")
def test_a_larger_table_is_audited_by_more_tasks(make):
    def audit(n_sound):
        tables = {table.name: make(table) for table in KEYED_TABLES}
        faulty = [
            (-1, "a"),
            (-1, "a"),
            (-2, "a"),
            (-2, None),
            *[(-3, "abc"[:n]) for n in range(9)],
        ]
        sound = [(n, "a") for n in range(n_sound)]
        tables[GL_ENTRIES.name] = make(GL_ENTRIES, "gl_id description", *sound, *faulty)
        tables[VENDOR.name] = make(
            VENDOR, "price_date security_id", (1, None), *[(None, None)] * 8
        )
        return find_key_violations(tables)

    small, large = audit(24), audit(960)
    assert (
        row_multiset(small)
        == row_multiset(large)
        == {
            (GL_ENTRIES.name, None, None, -1, 2, 1): 1,
            (GL_ENTRIES.name, None, None, -2, 2, 2): 1,
            (GL_ENTRIES.name, None, None, -3, 9, 4): 1,
            (VENDOR.name, day(1), None, None, 1, 1): 1,
            (VENDOR.name, None, None, None, 8, 1): 1,
        }
    )
    assert large.rdd.getNumPartitions() >= small.rdd.getNumPartitions() + 30
