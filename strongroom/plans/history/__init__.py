"""Tables that track changes across deliveries: versions, current state and merged events."""
