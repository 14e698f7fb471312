"""Graph analytics on invitations, direct messages and group audience overlap."""
