"""Multi-step workflows that write data: loading the game store and publishing reports."""
