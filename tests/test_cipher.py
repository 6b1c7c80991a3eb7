import base64
import pytest
from pyspark.sql import functions as F

# Test vectors made with a throwaway password, not a real secret.
VECTORS = {"": "Iqk+zRc5wLE=", "spark": "ij44Sb2ehA4=", "8 bytes!": "b6A5/GnYOyrSSJUW+Lw+zw==",
           "grüße 世界": "EU1enn0vORzgZPiVRDdajg=="}


def test_a_repeated_scan_adds_no_rows(spark, tiny, scratch):
    from rivulet.plans import cipher

    for job in (cipher.encrypted_file_scan, cipher.sharded_encrypted_scan):
        first = job(spark, tiny, out_dir=f"{scratch}/{job.__name__}").count()
        assert first and job(spark, tiny, out_dir=f"{scratch}/{job.__name__}").count() == first


def test_shard_write_balance_adds_up(spark, tiny, scratch):
    from rivulet.plans import cipher

    found = {r.shard: r for r in cipher.shard_write_balance(spark, tiny, out_dir=scratch, shards=3).collect()}
    lines = {r.shard: r["lines"] for r in cipher.shard_counts(spark, tiny, shards=3).collect()}
    assert {k: r.n_lines for k, r in found.items()} == lines
    assert all(r.file_bytes > 0 for r in found.values() if r.n_lines)
