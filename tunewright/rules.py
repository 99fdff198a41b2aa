"""Deployment-specific configuration, passed to every job as a parameter."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class MigrationRules:
    """Configuration for playlist entry eligibility, source ranking and new source metadata.

    Attributes:
        cutoff: Only entries created strictly after this timestamp are migrated.
        url_prefix: Prefix before the video key in a canonical watch URL.
        short_prefixes: Prefixes before the video key in alternative watch URL formats.
        preferred_formats: Format IDs in order of preference, used to break ties between sources.
        batch: Batch number written to ``is_migrate`` for every source that a run creates.
        source_name: The ``source_name`` of created sources.
        cdn: The host that serves the files of created sources.
        info_prefix: Created sources get ``<prefix>_title`` and ``<prefix>_artist`` in ``info``.
    """

    cutoff: datetime = datetime(2019, 6, 28)
    url_prefix: str = "https://video.example/watch?v="
    short_prefixes: tuple[str, ...] = ("https://v.example/",)
    preferred_formats: tuple[str, ...] = ("FMT_A", "FMT_B", "FMT_C")
    batch: int = 200805
    source_name: str = "youtube"
    cdn: str = "cdn0.example"
    info_prefix: str = "catalog"


@dataclass(frozen=True)
class CrawlRules:
    """Configuration for submitting artist image crawl tasks and reporting results to editors.

    Attributes:
        action_id: The crawler action that fetches an image.
        priority: The queue priority of new tasks.
        requested_by: The person in charge, stored as ``PIC`` in a task's detail.
        success_message: Message shown to editors when a sheet has no failed images.
    """

    action_id: str = "FETCH_IMAGE"
    priority: int = 99
    requested_by: str = "curator"
    success_message: str = "Upload thành công 100% nhé các em ^ - ^"
