"""Numbered releases: a commit protocol for publishing multiple folders atomically.

Data is staged in new folders that are not yet visible to readers. A release is a small JSON
manifest in ``_releases/<number>/`` that lists them; readers use the highest-numbered manifest. A
job that fails midway publishes nothing, and nothing is ever modified in place or deleted.

A writer claims a release number by renaming a folder to that path. Only one concurrent writer can
succeed on HDFS, POSIX and other file systems with atomic renames. On an object store without them,
run one writer per location at a time.
"""

import bisect
import json
import uuid

from matchlake.folders import Folder

_MANIFEST_FILE = "release.json"


def get_latest_release(folder: Folder) -> tuple[int, dict]:
    """Return the number and content of the latest release, or ``(0, {})`` if there is none."""
    upper_bound = 1
    while _is_published(folder, upper_bound):
        upper_bound *= 2
    # Release numbers are contiguous, so binary search avoids listing an ever-growing directory.
    number = bisect.bisect_left(
        range(1, upper_bound), True, key=lambda n: not _is_published(folder, n)
    )
    return number, read_release(folder, number)


def read_release(folder: Folder, number: int) -> dict:
    """Return the content of the given release."""
    return _read_manifest(folder, number)["content"] if number else {}


def try_publish_release(folder: Folder, number: int, content: dict) -> bool:
    """Publish ``content`` as release ``number``. Return False if another writer claimed it."""
    writer_id = uuid.uuid4().hex
    staging_dir = f"_releases/pending-{writer_id}"
    folder.write_text(
        f"{staging_dir}/{_MANIFEST_FILE}",
        json.dumps({"writer": writer_id, "content": content}),
    )
    # Renaming to an existing release path may nest the folder inside it and still report success,
    # so check the manifest to see which writer won.
    folder.rename(staging_dir, _release_path(number))
    return _read_manifest(folder, number)["writer"] == writer_id


def _release_path(number: int) -> str:
    return f"_releases/{number:010d}"


def _is_published(folder: Folder, number: int) -> bool:
    return folder.exists(f"{_release_path(number)}/{_MANIFEST_FILE}")


def _read_manifest(folder: Folder, number: int) -> dict:
    return json.loads(folder.read_text(f"{_release_path(number)}/{_MANIFEST_FILE}"))
