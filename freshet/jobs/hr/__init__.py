"""HR feed jobs: load its endpoints and build the employee tables derived from them."""
