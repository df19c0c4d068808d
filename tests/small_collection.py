"""A synthetic dataset small enough to verify by hand, and a fake network that records its requests.

Edge cases: the Dog category has two labels, image ``d4`` is missing from the catalog, ``c3`` shares its URL with
``a1``, ``b2`` shares its file name with ``a1``, the URL of ``f6`` has no file name, and ``g7`` has an unknown label.
"""

from pathlib import Path

from pyspark.sql import SparkSession

from boxsift.operators.fetch import Fetcher, VirtualClock
from boxsift.sources.dataset import Dataset
from boxsift.sources.transports import function_transport
from tests.support import create_df

CLASSES = [
    ("/m/ball", "Football"),
    ("/m/person", "Person"),
    ("/m/dog", "Dog"),
    ("/m/pup", "Dog"),
]
LABELS_BY_IMAGE = {
    "a1": ["ball", "person", "person"],
    "b2": ["person"],
    "c3": ["ball", "person"],
    "d4": ["ball", "person"],
    "e5": ["ball", "person"],
    "f6": ["dog", "pup"],
    "g7": ["unknown"],
}
BOXES = [
    (image_id, f"/m/{label}")
    for image_id, labels in LABELS_BY_IMAGE.items()
    for label in labels
]
URLS = {
    "a1": "https://x.example/1/a.jpg",
    "b2": "https://x.example/2/a.jpg",
    "c3": "https://x.example/1/a.jpg",
    "e5": "https://x.example/e.jpg?s=1",
    "f6": "https://x.example/f/",
    "g7": "https://x.example/g.jpg",
}


def build_small_dataset(spark: SparkSession) -> Dataset:
    rows_by_schema = {
        "label_name string, category string": CLASSES,
        "image_id string, label_name string": BOXES,
        "image_id string, original_url string": URLS.items(),
    }
    return Dataset(
        *(
            create_df(
                spark,
                [(line_no, *row) for line_no, row in enumerate(rows)],
                f"line_no bigint, {schema}",
            )
            for schema, rows in rows_by_schema.items()
        )
    )


class RecordingNetwork:
    """Fake network that echoes each URL as the response body. Spark tasks log their requests to a file."""

    def __init__(self, log_dir: Path) -> None:
        self._log = log_dir / "calls.log"
        self._log.touch()

    def fetcher(
        self, statuses: dict[str, int | None] | None = None, **options
    ) -> Fetcher:
        """Build a fetcher. ``statuses`` overrides the default HTTP 200 per URL; None simulates a transport error."""
        log_path, statuses = self._log, statuses or {}

        def handle_request(url: str) -> tuple[int, bytes]:
            with log_path.open("a") as log_file:
                log_file.write(f"{url}\n")
            if statuses.get(url, 200) is None:
                raise ConnectionError("unplugged")
            return statuses.get(url, 200), url.encode()

        return Fetcher(
            function_transport(handle_request),
            **{"clock": VirtualClock, "lanes": 2, **options},
        )

    def take_calls(self) -> list[str]:
        """Return the logged request URLs in sorted order and clear the log."""
        calls = self._log.read_text().splitlines()
        self._log.write_text("")
        return sorted(calls)
