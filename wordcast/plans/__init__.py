"""Build the model as a single job, as five separate steps, or as a restartable pipeline."""
