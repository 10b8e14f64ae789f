"""Line-level validation and department reporting for a raw employee text file."""
