"""Reading and writing the contact-centre tables."""
