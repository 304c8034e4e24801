"""Sources and sinks: landed feed tables, landed files, and warehouse tables."""

from salesloom.sources.feeds import Landing, read_feed_india, read_feed_usa, read_feed_france
from salesloom.sources.files import FileLanding
from salesloom.sources.warehouse import Warehouse

__all__ = ["FileLanding", "Landing", "read_feed_india", "read_feed_usa", "read_feed_france", "Warehouse"]
