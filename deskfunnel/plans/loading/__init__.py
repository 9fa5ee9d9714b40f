"""Jobs that load the warehouse's log and user directory, and build reports from them."""
