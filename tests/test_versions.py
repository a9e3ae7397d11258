"""Test latest-manifest lookup, including when a crash leaves the version hint stale, corrupt or missing."""

import pytest

from tillcast.sources import filesystem
from tillcast.sources.versions import ManifestLog


@pytest.fixture
def versions(spark, tmp_path):
    manifest_log = ManifestLog(spark, str(tmp_path))
    assert manifest_log.latest() == (0, {})
    for version in (1, 2, 3):
        manifest_log.publish(version, {"run": version})
    return manifest_log


def test_finds_latest_manifest_without_directory_listing(versions, monkeypatch):
    monkeypatch.delattr(filesystem, "last_match")
    assert versions.latest() == (3, {"run": 3})


@pytest.mark.parametrize("hint", [b"1", b"", b"junk", b"9"])
def test_finds_latest_manifest_with_stale_or_invalid_hint(spark, versions, hint):
    filesystem.write_bytes(spark, f"{versions.root}/manifests/_recent", hint)
    assert versions.latest() == (3, {"run": 3})


def test_finds_latest_manifest_when_hint_fails_checksum(versions, tmp_path):
    (tmp_path / "manifests" / "_recent").write_bytes(b"2")
    assert versions.latest() == (3, {"run": 3})


def test_finds_latest_manifest_without_hint(spark, tmp_path):
    filesystem.write_json_atomic(
        spark, f"{tmp_path}/manifests/0000000007.json", {"run": 7}
    )
    assert ManifestLog(spark, str(tmp_path)).latest() == (7, {"run": 7})
