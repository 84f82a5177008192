-- The platforms that every complete profile payload describes.
SELECT unnest(['Twitter', 'LinkedIn', 'Facebook', 'Instagram', 'GitHub']) AS platform
