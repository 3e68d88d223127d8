"""Entity resolution for shop registrations that refer to the same shop or share an owner."""
