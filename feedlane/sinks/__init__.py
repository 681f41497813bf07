"""Writers: the change topic, the typed target table and report tables."""
