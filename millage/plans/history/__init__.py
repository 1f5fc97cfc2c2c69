"""History and change tracking for the assessment roll and tax bills."""
