"""GPS trajectory processing: track transformations, stay points, leg segmentation and undeclared trip detection."""
