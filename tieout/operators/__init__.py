"""Financial controls implemented as DataFrame transformations."""
