"""Cost, recipients and duration of exemptions and abatements."""
