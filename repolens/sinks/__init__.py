"""Writers: topic publishing and quarantine folders."""
