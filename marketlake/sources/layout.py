"""Directory layout of the layers under a lake's root."""

from dataclasses import dataclass

from marketlake.sources.files import join_path

BRONZE_PREFIX = "raw"


@dataclass(frozen=True)
class Lake:
    """Default lake layout. Single-layer jobs take the layer's root, so they support any layout."""

    root: str

    @property
    def bronze(self) -> str:
        return self.path(BRONZE_PREFIX)

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.path("checkpoints", stream_name)

    def path(self, *parts: str) -> str:
        """Return a path under the lake root."""
        return join_path(self.root, *parts)
