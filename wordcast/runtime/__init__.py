"""What jobs need from their surroundings: a session, folders and shared scratch space."""
