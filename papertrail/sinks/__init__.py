"""Writers for report datasets and the publisher's CSV layout."""
